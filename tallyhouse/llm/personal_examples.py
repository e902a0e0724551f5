"""Synthetic sentences with labelled PII, for training when no annotated texts are available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.personal_patterns import (
    LOW_CONFIDENCE_RECOGNISERS,
    NON_PII_CUES,
    UNITS,
    extract_digits,
    luhn_sum,
)

# Characters that can replace each template placeholder. A "?" becomes the Luhn check digit.
_PLACEHOLDER_CHARS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "abcdeghilmnoprstu",
    "^": "0123456789abcdef",
}

# Formats that are PII unless the context indicates otherwise.
_DISTINCTIVE_TEMPLATES = {
    "spelled_email": (
        "~~~~ [at] ~~~~~ [dot] ~~~",
        "~~.~~~(at)~~~~.~~",
        "~~~~~ at ~~~~ dot ~~~",
    ),
    "local_phone": ("(%##) ###-####", "%##-###-####", "%##.###.####", "0%# #### ####"),
    "national_id": ("%##-##-####",),
    "grouped_card": ("4### #### #### ###?", "5###.####.####.###?", "4##############?"),
    "bank_account": ("DE## #### #### #### #### ##", "GB##WEST##############"),
    "long_ip": ("2^^^:^^^:^^^^:^:^^^:^^^^:^^:^^^^", "2^^^:^^^::^^^^:^^^"),
}
# Formats that are PII only when preceded by a context cue.
_AMBIGUOUS_TEMPLATES = {
    "spelled_email": ("~~~~ at ~~~~~~~.~~~", "~~.~~~~~ at ~~~~.~~~~~.~~"),
    "local_phone": (
        "%#########",
        "%##-####",
        "%## ### ###",
        "0%### ######",
        "0% ## ## ## ##",
    ),
    "national_id": ("%########", "%## ## ####"),
    "grouped_card": ("#### #### #### ####", "################"),
    "birth_date": ("19##-0%-1#", "1#/0%/19##", "%.%.200#"),
}
# Formats that are never PII: times, ranges, amounts, versions, ISBNs and lists.
_NEGATIVE_TEMPLATES = (
    "1#:2#:3#",
    "19##-20##",
    "%.###.###",
    "% ### ###",
    "%###.####",
    "%.#######",
    "1#.#.####.###",
    "%##.###.###.###",
    "978-%-###-#####-#",
    "## ## ## ## ## ##",
)
_PREFIXES = (
    "",
    "see ",
    "it is ",
    "and then ",
    "we noted that ",
    "als Nächstes ",
    "voir ",
)
_CONNECTORS = (" ", ": ", " is ", " no. ", " number ")
_SUFFIXES = ("", ".", ", thanks", " for now", " and so on.", "\n", " 1#/2#")


def generate_synthetic_examples(spark: SparkSession, count: int) -> DataFrame:
    """Return ``count`` rows, each with a ``text`` containing one value and its PII ``spans``."""
    template_exprs = [
        f"struct('{kind}' AS kind, '{template}' AS shape, {templates_by_kind is _DISTINCTIVE_TEMPLATES} AS tells)"
        for templates_by_kind in (
            _DISTINCTIVE_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            {"": _NEGATIVE_TEMPLATES},
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    cues = F.create_map(
        *(
            F.lit(part)
            for r in LOW_CONFIDENCE_RECOGNISERS
            for part in (r.kind, list(r.cues))
        )
    )
    sampled_templates = (
        spark.range(count, numPartitions=1)
        .select(
            "id",
            _choose_by_hash(
                F.expr(f"array({', '.join(template_exprs)})"), "shape"
            ).alias("drawn"),
        )
        .select("id", "drawn.*")
        .withColumn(
            "setting", _choose_by_hash(["cue", "none", "impersonal", "unit"], "set")
        )
    )
    context_type = F.col("setting")
    cue = F.when(
        context_type == "cue", _choose_by_hash(F.try_element_at(cues, "kind"), "cue")
    ).when(context_type == "impersonal", _choose_by_hash(NON_PII_CUES, "cue"))
    unit = F.when(
        context_type == "unit", F.concat(F.lit(" "), _choose_by_hash(UNITS, "unit"))
    )
    cue_phrase = F.concat(cue, _choose_by_hash(_CONNECTORS, "link"))
    sentence_parts = sampled_templates.select(
        "kind",
        F.expr(
            "kind != '' AND (setting = 'cue' OR setting = 'none' AND tells) AS is_personal"
        ),
        F.concat_ws("", _choose_by_hash(_PREFIXES, "open"), cue_phrase).alias("head"),
        _fill_template(F.col("shape")).alias("draft"),
        F.coalesce(unit, _fill_template(_choose_by_hash(_SUFFIXES, "close"))).alias(
            "tail"
        ),
    )
    check_digit = F.pmod(
        -luhn_sum(extract_digits(F.translate("draft", "?", "0"))), 10
    ).cast("string")
    span_expr = "struct(kind, length(head) AS start, length(head || draft) AS end)"
    return sentence_parts.select(
        F.concat("head", F.replace("draft", F.lit("?"), check_digit), "tail").alias(
            "text"
        ),
        F.expr(f"if(is_personal, array({span_expr}), array()) AS spans"),
    )


def _choose_by_hash(choices: Column | tuple | list, salt: str) -> Column:
    options = choices if isinstance(choices, Column) else F.lit(list(choices))
    return options[F.pmod(F.hash("id", F.lit(salt)), F.size(options))]


def _fill_template(template: Column) -> Column:
    placeholder_map = F.create_map(
        *(F.lit(part) for entry in _PLACEHOLDER_CHARS.items() for part in entry)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        choices = F.coalesce(F.try_element_at(placeholder_map, char), char)
        return F.substring(
            choices, F.pmod(F.hash("id", index), F.length(choices)) + 1, 1
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(template, F.lit("(?s)."), 0), fill_placeholder
        ),
        "",
    )
