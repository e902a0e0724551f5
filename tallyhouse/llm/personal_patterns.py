"""Regex recognisers and feature extraction for candidate PII spans.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear-time on
very long character runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.spans import let, matches, spans_when


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. It is a multiple of 10 for valid numbers."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda d: F.length(d).between(14, 19) & (luhn_sum(d) % 10 == 0),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class Recogniser:
    """A rule that finds matches of ``pattern`` that pass the optional ``check`` validator.

    ``gate`` is a prefilter regex: texts that do not match it are skipped. ``cues`` are context
    keywords that typically precede this kind of value.
    """

    kind: str
    pattern: str
    gate: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    cues: Sequence[str] = ()


# These matches are treated as PII based on format alone.
HIGH_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gate="@",
    ),
    Recogniser("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ipv4_address),
    Recogniser("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card_number),
    Recogniser("phone", r"\+[0-9][ ().0-9-]+[0-9]", check=_is_phone_number),
)
# These matches could also be order numbers, times or dates, so the model scores them.
LOW_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z][\w-]++){1,8}",
        gate=r"(?i)[\[( ](?:at[\])]|dot[\]) ]|at [\w-]++\.[a-z])",
        cues=("email", "mail", "write to", "contact"),
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+])\(?[0-9](?:(?:[.-]| ?\(|\) ?| )?[0-9]){6,13}(?!\w)",
        cues=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
    ),
    Recogniser(
        "national_id",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        cues=("ssn", "social security", "passport", "tax id"),
    ),
    Recogniser(
        "grouped_card",
        r"(?<!\w)[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?!\w)",
        cues=("card", "credit", "debit", "karte", "carte", "tarjeta"),
    ),
    Recogniser(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        cues=("iban", "account", "konto", "compte", "cuenta"),
    ),
    Recogniser(
        "long_ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        cues=("ip", "address", "client", "login from"),
    ),
    Recogniser(
        "birth_date",
        r"(?<![\w./-])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}(?![\w/-])",
        cues=("born", "birth", "birthday", "dob", "geboren", "naissance", "nacimiento"),
    ),
)
RECOGNISERS = (*HIGH_CONFIDENCE_RECOGNISERS, *LOW_CONFIDENCE_RECOGNISERS)

# Preceding keywords and trailing units that indicate a number is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "total",
    "issued",
)
UNITS = ("kg", "km", "bytes", "euros", "dollars", "people", "times")


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans, which may overlap, each with its recogniser's ``rank``."""

    def apply_recogniser(rank: int, recogniser: Recogniser) -> Column:
        candidates = matches(text, recogniser.pattern)
        if recogniser.check:
            candidates = F.filter(
                candidates, lambda match: recogniser.check(match["value"])
            )
        return F.transform(
            candidates, lambda match: match.withField("rank", F.lit(rank))
        )

    spans_by_gate = {}
    for rank, recogniser in enumerate(RECOGNISERS):
        spans_by_gate.setdefault(recogniser.gate, []).append(
            apply_recogniser(rank, recogniser)
        )
    return F.concat(
        *(
            spans_when(text.rlike(gate), F.concat(*spans))
            for gate, spans in spans_by_gate.items()
        )
    )


def get_candidate_kind(candidate: Column) -> Column:
    """Return the PII kind of a candidate span."""
    return F.lit([recogniser.kind for recogniser in RECOGNISERS])[candidate["rank"]]


def features(candidate: Column) -> Column:
    """Extract a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    has_matching_cue = F.coalesce(
        *(
            F.when(
                candidate["rank"] == rank,
                before.rlike(_build_keyword_pattern(recogniser.cues)),
            )
            for rank, recogniser in enumerate(RECOGNISERS)
            if recogniser.cues
        ),
        F.lit(False),
    )
    count_patterns = ("[0-9]", "[A-Za-z]", " ", r"\.", "-", ":", r"[\[(]", r"\w+")
    feature_cols = [
        candidate["rank"],
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
        *(
            F.length(F.regexp_extract(value, pattern, 1))
            for pattern in (r"(\w+)", r"\w\W+(\w+)")
        ),
        F.length(F.regexp_extract(F.reverse(value), r"\w+", 0)),
        F.ascii(extract_digits(value)),
        _is_card_number(value),
        has_matching_cue,
        before.rlike(_build_keyword_pattern(NON_PII_CUES)),
        before.rlike(r"[0-9$€£#]\W?$"),
        after.rlike(rf"^ ?(?:%|{_build_keyword_pattern(UNITS)})"),
        after.rlike(r"^\W?[0-9]"),
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))


def _build_keyword_pattern(words: Sequence[str]) -> str:
    return rf"(?iu)\b(?:{'|'.join(words)})\b"
