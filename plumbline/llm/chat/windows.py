"""Split conversations into windows that fit a token budget."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import make_struct
from plumbline.llm.chat.segments import segment_turns
from plumbline.llm.chat.template import ChatTemplate
from plumbline.llm.common.expressions import last_element, let, prefix_sums

TokenCounter = Callable[[Column], Column]


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the total ``tokens`` in a window and on the history it may repeat."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    # Force a new window at this turn interval to bound how much of a conversation a task holds.
    max_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.max_turns:
            raise ValueError("history_turns must be at least 0 and less than max_turns")


def count_pieces(text: Column) -> Column:
    """Estimate tokens by counting runs of up to 8 letters or 3 digits, and other non-space characters."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,8}|\p{N}{1,3}|\S"))


def build_chat_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: TokenCounter = count_pieces,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per window.

    Turns are packed greedily, and each is new in exactly one window. A window starts by repeating
    the conversation's initial system turn and as much recent history as the budget allows.
    The loss mask covers only new assistant text. Turns are never truncated: an oversized turn gets
    its own window, flagged ``over_budget``.

    Each window has ``conv_id``, ``first_turn`` (zero-based position of its first new turn), the
    ``n_repeated`` and ``n_new`` turn counts, ``n_tokens``, the formatted ``text``, ``loss_spans``
    in code points, and ``conversation_turns`` (total turns in the conversation). The result is
    partitioned by ``stretch``, the conversation chunk key, so grouping by it needs no shuffle.

    Null roles and texts become empty strings. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """

    def format_turn(position: Column, role: Column, text: Column) -> Column:
        return let(
            template.render(role, text),
            lambda rendered: make_struct(
                position=position.cast("bigint"),
                tokens=count_tokens(rendered),
                target_at=F.when(role == "assistant", F.length(template.header(role))),
                rendered=rendered,
            ),
        )

    segments = segment_turns(turns, budget.max_turns, budget.history_turns, format_turn)
    window_bounds = let(
        prefix_sums(F.transform("turns", _turn_token_cost)),
        lambda sums: _compute_window_bounds(sums, budget),
    )
    windows = F.transform(
        window_bounds, lambda bounds: _build_window(bounds, budget, template)
    )
    return segments.select(
        "stretch.conv_id", F.inline(windows), "conversation_turns", "stretch"
    )


def _turn_token_cost(turn: Column) -> Column:
    """Return a turn's token count, or 0 for the initial system turn, which is budgeted per window."""
    return F.when((turn["position"] == 0) & F.isnotnull("system"), 0).otherwise(
        turn["tokens"]
    )


def _compute_window_bounds(token_sums: Column, budget: TokenBudget) -> Column:
    """Compute each window's turn indices: ``history`` start, ``first`` new turn and exclusive ``end``.

    ``token_sums`` holds prefix sums of the token counts, so any span's cost is one subtraction.
    """
    available_tokens = budget.tokens - F.coalesce("system.tokens", F.lit(0))

    def start_window(turn: Column) -> Column:
        candidates = F.sequence(F.greatest(turn - budget.history_turns, F.lit(0)), turn)
        min_offset = F.greatest(
            token_sums[turn] - budget.history_tokens,
            token_sums[turn + 1] - available_tokens,
        )
        history_start = F.array_min(
            F.filter(candidates, lambda i: token_sums[i] >= min_offset)
        )
        return make_struct(
            history=F.coalesce(history_start, turn), first=turn, end=turn + 1
        )

    def add_turn(windows: Column, turn: Column) -> Column:
        completed = F.slice(windows, 1, F.size(windows) - 1)
        current = last_element(windows)
        extended = F.array_append(completed, current.withField("end", turn + 1))
        fits_budget = (
            token_sums[turn + 1] - token_sums[current["history"]] <= available_tokens
        )
        return F.when(fits_budget, extended).otherwise(
            F.array_append(windows, start_window(turn))
        )

    empty_bounds = F.array().cast("array<struct<history: int, first: int, end: int>>")
    return F.aggregate(
        F.sequence("carried", F.size("turns") - 1), empty_bounds, add_turn
    )


def _build_window(
    bounds: Column, budget: TokenBudget, template: ChatTemplate
) -> Column:
    turns = F.col("turns")
    n_new = bounds["end"] - bounds["first"]
    system_turn = F.when(turns[bounds["history"]]["position"] > 0, F.col("system"))
    turn_slice = F.slice(
        turns, bounds["history"] + 1, bounds["end"] - bounds["history"]
    )

    def build_loss_spans(window_turns: Column, offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            start = offsets[i] + turn["target_at"]
            end = offsets[i + 1] - len(template.turn_end)
            return F.when(
                (i >= F.size(window_turns) - n_new) & (start < end),
                make_struct(start=start, end=end),
            )

        return F.array_compact(F.transform(window_turns, build_span))

    def build_window_struct(window_turns: Column) -> Column:
        n_tokens = F.aggregate(
            window_turns["tokens"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        lengths = F.transform(
            window_turns["rendered"], lambda rendered: F.length(rendered)
        )
        return make_struct(
            first_turn=turns[bounds["first"]]["position"],
            n_repeated=F.size(window_turns) - n_new,
            n_new=n_new,
            n_tokens=n_tokens,
            over_budget=n_tokens > budget.tokens,
            text=F.array_join(window_turns["rendered"], ""),
            loss_spans=let(
                prefix_sums(lengths),
                lambda offsets: build_loss_spans(window_turns, offsets),
            ),
        )

    return let(
        F.concat(F.array_compact(F.array(system_turn)), turn_slice), build_window_struct
    )
