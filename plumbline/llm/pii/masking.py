"""Mask text spans with placeholder labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.values import make_struct
from plumbline.llm.common.expressions import last_element, let, prefix_sums

# Seeking to a code point scans the string from the start, so split the text into pages first.
_PAGE_CHARS = 1024


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``.

    Overlapping spans are merged and use the earliest span's label, with ties going to the longest.
    """

    def slice_pages(pages: Column, start: Column, end: Column) -> Column:
        first_page, last_page = (
            (offset / _PAGE_CHARS).cast("int") for offset in (start, end)
        )
        joined = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return F.substring(
            joined, (start % _PAGE_CHARS + 1).cast("int"), (end - start).cast("int")
        )

    def replace_spans(sorted_spans: Column, max_ends: Column, pages: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_pages(pages, max_ends[i], span["start"]), span["label"]
            )
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = slice_pages(pages, last_element(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_masks(sorted_spans: Column) -> Column:
        max_ends = prefix_sums(
            sorted_spans["end"], lambda acc, end: F.greatest(acc, end)
        )
        pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        result = let(
            make_struct(covered=max_ends, pages=pages),
            lambda bindings: replace_spans(
                sorted_spans, bindings["covered"], bindings["pages"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, result).otherwise(text)

    def to_sortable_span(span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return make_struct(
            start=span["start"], shortness=-span["end"], end=span["end"], label=label
        )

    return let(F.sort_array(F.transform(spans, to_sortable_span)), apply_masks)
