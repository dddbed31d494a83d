"""Format-preserving PII pseudonymization using a keyed Feistel network built from native Spark functions.

Card numbers map to Luhn-valid card numbers, and dates to valid dates. The mapping depends only on the key, so equal
values get the same pseudonym across documents and runs without a lookup table or a shuffle.
The network is modeled on FF1 but is not FF1-compliant. Anyone with the key can reverse it.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.pii_formats import (
    ALPHANUMERIC,
    PII_FORMATS,
    DIGIT_GROUPS_PATTERN,
    PiiFormat,
    split_around_cards,
    replace_matches,
    let,
)

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))
FEISTEL_ROUNDS = 10

# Skip matches inside a longer word or dotted number, but allow a time after a date or an extension after a phone number.
_CANDIDATE_PATTERN = (
    rf"(?<![{ALPHANUMERIC}])(?<![0-9]\.)"
    f"(?:{DIGIT_GROUPS_PATTERN}|{'|'.join(fmt.pattern for fmt in PII_FORMATS)})"
    rf"(?:(?![{ALPHANUMERIC}]|\.[0-9])|(?=T\d\d:)|(?<=\d{{3}}[.-]\d{{4}})(?=x\d))"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace valid ``PII_FORMATS`` values in ``text`` and list the replacements in a ``pseudonyms`` column.

    Each entry holds the ``kind`` and the new ``value``. Character length is preserved, except for dates with a month
    name or a single-digit field. All other text is unchanged, including numbers that fail their checksum and invalid
    dates. Slash- or dash-separated dates that end in the year are parsed month-first where possible.
    As with any permutation, a value may map to itself.

    Texts are processed independently, and all rows and columns are preserved, including duplicate rows and null ids.
    Null and empty texts are unchanged and have no pseudonyms. Empty input returns no rows. An existing ``pseudonyms``
    column is overwritten.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    # The prefix lets spark.sql.redaction.string.regex redact the key from query plans and logs.
    secret = f"pseudonym-key-{hashlib.sha256(key.encode()).hexdigest()}"
    candidates = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_CANDIDATE_PATTERN), 0
    )
    pseudonyms_df = docs.withColumn(
        "pseudonyms",
        F.transform(
            candidates, lambda candidate: _pseudonymize_parts(candidate, secret)
        ),
    )
    replacements = F.transform(
        "pseudonyms", lambda parts: F.concat_ws("", parts["value"])
    )
    pseudonymized_text = replace_matches(
        F.col("text"), _CANDIDATE_PATTERN, replacements
    )
    return pseudonyms_df.withColumns(
        {
            "text": F.when(F.size("pseudonyms") > 0, pseudonymized_text).otherwise(
                F.col("text")
            ),
            "pseudonyms": F.filter(
                F.flatten("pseudonyms"), lambda part: part["kind"].isNotNull()
            ),
        }
    )


def feistel_permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Encrypt ``symbols`` with a keyed permutation over all arrays with the given ``radices``.

    The Feistel halves are the symbols at even and odd indices. Each round adds offsets to one half, modulo each radix,
    derived by SHA-256 from the key and the other half. Subtracting them inverts the round, so there are no collisions.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        seed_parts = (
            key,
            round_num.cast("string"),
            radices.cast("array<string>"),
            fixed_half.cast("array<string>"),
        )

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            offset = F.conv(
                F.sha2(F.concat(seed, index.cast("string")), 256).substr(1, 12), 16, 10
            ).cast("long")
            return F.when(
                (index + round_num) % 2 == 0,
                ((symbol + offset) % radices[index]).cast("int"),
            ).otherwise(symbol)

        return let(
            F.sha2(F.concat_ws(",", *seed_parts), 256),
            lambda seed: F.transform(
                state, lambda symbol, index: shift_symbol(seed, symbol, index)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), symbols, apply_round
    )


def _pseudonymize_parts(candidate: Column, secret: str) -> Column:
    parts = F.when(
        candidate.rlike(f"^{DIGIT_GROUPS_PATTERN}$"), split_around_cards(candidate)
    ).otherwise(F.array(candidate))
    return F.transform(parts, lambda value: _pseudonymize_value(value, secret))


def _pseudonymize_value(value: Column, secret: str) -> Column:
    """Return a candidate's ``kind`` and pseudonymized ``value``, or a null kind and the original value if invalid."""

    def pseudonymize_with_format(format_index: Column) -> Column:
        def dispatch_by_format(func: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == index, func(fmt))
                    for index, fmt in enumerate(PII_FORMATS)
                )
            )

        def build_pseudonym(numeral: Column) -> Column:
            kind = F.get(F.lit([fmt.kind for fmt in PII_FORMATS]), format_index)
            symbols = feistel_permute(
                numeral["symbols"], numeral["radices"], F.concat(F.lit(secret), kind)
            )
            formatted = let(
                symbols,
                lambda permuted: dispatch_by_format(
                    lambda fmt: fmt.write(value, permuted)
                ),
            )
            is_valid = numeral.isNotNull()
            replacement = F.when(is_valid, formatted).otherwise(value)
            return F.struct(
                F.when(is_valid, kind).alias("kind"), replacement.alias("value")
            )

        return let(dispatch_by_format(lambda fmt: fmt.read(value)), build_pseudonym)

    matching_indices = (
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), index)
        for index, fmt in enumerate(PII_FORMATS)
    )
    return let(F.coalesce(*matching_indices), pseudonymize_with_format)
