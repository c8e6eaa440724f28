"""PII entity types, each with a candidate regex and the labellers that vote on its matches.

Patterns use possessive quantifiers and only match from the start of a run of their characters, so
they run in linear time and avoid stack overflows on text of any length.
"""

from dataclasses import dataclass

from plumbline.llm.pii import gazetteers
from plumbline.llm.pii.labellers import (
    Labeller,
    Test,
    has_digit_count,
    one_of,
    passes_luhn,
    passes_mod_97,
    preceded_by,
    matches_pattern,
    stands_alone,
    make_labeller,
)


@dataclass(frozen=True)
class EntityType:
    name: str
    # Regex whose leftmost non-overlapping matches are the candidates.
    pattern: str
    # Cheap prefilter regex. Text that does not match it has no candidates.
    hint: str
    labellers: dict[str, Labeller]
    # Candidates that satisfy this predicate are base spans and are kept regardless of votes.
    is_certain: Test | None = None


_DIGIT = "[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_is_ipv4_address = matches_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}")
_is_placeholder = matches_pattern(rf"(?i){one_of(gazetteers.PLACEHOLDERS)}|[<$*{{].*")
_has_password_cue = matches_pattern(
    r"(?is).*(?:pass(?:word|wort|wd|phrase)|pwd|secret)\W{1,5}"
)

_reference_number_cue = preceded_by(
    "order invoice isbn sku serial tracking ticket part model", says=-1
)
_phone_cue = preceded_by("phone tel telephone telefon mobile cell fax call contact")

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        labellers={
            "shape": make_labeller(
                matches_pattern(r"\w[^@]{0,63}@.*\.[A-Za-z]{2,}"), failed=-1
            ),
            "domain": make_labeller(
                matches_pattern(rf"(?i).*\.{one_of(gazetteers.TOP_LEVEL_DOMAINS)}")
            ),
            "cue": preceded_by("mail email mailto contact write"),
        },
        is_certain=lambda value: value.contains("@"),
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=_DIGIT,
        labellers={
            "shape": make_labeller(_is_ipv4_address, failed=-1),
            "alone": stands_alone,
            "cue": preceded_by("ip address host server client"),
            "version": preceded_by("version release build section", says=-1),
        },
        is_certain=_is_ipv4_address,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=_DIGIT,
        labellers={
            "shape": make_labeller(
                matches_pattern(r"\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
                failed=-1,
            ),
            "checksum": make_labeller(passes_luhn(13, 19), failed=-1),
            "issuer": make_labeller(
                matches_pattern(rf"(?=.{{13,23}}\z){one_of(gazetteers.CARD_ISSUERS)}.*")
            ),
            "alone": stands_alone,
            "cue": preceded_by("card visa mastercard amex credit debit"),
            "reference": _reference_number_cue,
        },
        is_certain=passes_luhn(16, 19),
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=_DIGIT,
        labellers={
            "shape": make_labeller(has_digit_count(7, 15), failed=-1),
            "country": make_labeller(
                matches_pattern(rf"\+{one_of(gazetteers.DIALLING_CODES)}[ (-].{{6,16}}")
            ),
            "alone": stands_alone,
            "cue": _phone_cue,
        },
        is_certain=has_digit_count(8, 15),
    ),
    EntityType(
        "local_phone",
        r"(?:\(\d{2,5}\) ?|(?<!\d)\d{3,5}[ ./-])\d{3,4}[ .-]\d{4}(?!\d)",
        hint=_DIGIT,
        labellers={
            "shape": make_labeller(
                matches_pattern(
                    r"\(\d+\) ?\d+[ -]\d+|\d{3}([.-])\d{3}\1\d{4}|0\d{2,4}[ /].*"
                )
            ),
            "alone": stands_alone,
            "cue": _phone_cue,
            "reference": _reference_number_cue,
        },
    ),
    EntityType(
        "national_id",
        r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
        hint=_DIGIT,
        labellers={
            "shape": make_labeller(
                matches_pattern(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+"), failed=-1
            ),
            "alone": stands_alone,
            "cue": preceded_by("ssn social security taxpayer"),
            "reference": _reference_number_cue,
        },
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?\d{1,3})?",
        hint=_DIGIT,
        labellers={
            "checksum": make_labeller(passes_mod_97, failed=-1),
            "country": make_labeller(
                matches_pattern(f"{one_of(gazetteers.IBAN_COUNTRIES)}.*"), failed=-1
            ),
            "alone": stands_alone,
            "cue": preceded_by("iban account konto compte cuenta"),
        },
    ),
    EntityType(
        "access_key",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d|[A-Z]{20})[\w-]++",
        hint=r"[0-9A-Z](?:(?<=\d)|[A-Z]{19})",
        labellers={
            "shape": make_labeller(
                matches_pattern(
                    r"[0-9a-fA-F]{32,64}|(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d){4}.*"
                )
            ),
            "prefix": make_labeller(
                matches_pattern(f"{one_of(gazetteers.KEY_PREFIXES)}.*")
            ),
            "cue": preceded_by("token key apikey secret bearer credential"),
            "digest": preceded_by(
                "commit sha md5 hash checksum revision uuid", says=-1
            ),
        },
    ),
    EntityType(
        "password",
        r"""(?:(?<=[=:])|(?<=[=:][ "'])|(?<=[=:] ["']))[^\s"'/=:][^\s"']{5,}+""",
        hint="[=:]",
        labellers={
            "shape": make_labeller(matches_pattern(r"\p{L}+[.,]?"), passed=-1),
            "placeholder": make_labeller(_is_placeholder, passed=-1),
            "cue": make_labeller(_has_password_cue, failed=-1, on="before"),
        },
    ),
    EntityType(
        "name",
        r"(?=[A-Z][a-z])(?<!\p{L})(\p{Lu}\p{Ll}++) (?!\1\b)\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        hint="[A-Z]",
        labellers={
            "given": make_labeller(
                matches_pattern(f"(?iu){one_of(gazetteers.GIVEN_NAMES)} .*"), failed=-1
            ),
            "family": make_labeller(
                matches_pattern(f"(?iu).* {one_of(gazetteers.FAMILY_NAMES)}")
            ),
            "title": preceded_by("mr mrs ms dr prof herr frau mme señor"),
            "cue": preceded_by("name named dear signed author regards sincerely"),
            "place": make_labeller(
                matches_pattern(f"(?i).* {one_of(gazetteers.STREET_TYPES)}"), passed=-1
            ),
        },
    ),
    EntityType(
        "address",
        r"(?<!\d)\d{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        hint=_DIGIT,
        labellers={
            "street": make_labeller(
                matches_pattern(f"(?i).* {one_of(gazetteers.STREET_TYPES)}"), failed=-1
            ),
            "alone": stands_alone,
            "cue": preceded_by("address live lives living ship deliver"),
        },
    ),
)
