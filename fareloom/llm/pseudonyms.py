"""Keyed, format-preserving pseudonymization of PII, using only Spark SQL expressions.

Card numbers, bank accounts, social security numbers, phone numbers, IP addresses and dates are
validated and then permuted among the valid values of their format: a card number still passes its
checksum and a date remains valid. Email local parts and credentials are permuted character by character.
A pseudonym depends only on the value and the key, so equal values map consistently across documents
without a shuffle or mapping table, and distinct values remain distinct.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.columns import let, text_or_empty, with_struct_fields
from fareloom.llm.feistel import permute
from fareloom.llm.personal_formats import (
    PII_PREFILTER_PATTERN,
    PiiFormat,
    matches,
    build_pii_formats,
    replace_matches,
)

# A match cannot be part of a longer word or dotted number, but a date may be followed by an ISO 8601 time.
LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d\.)"
RIGHT_BOUNDARY = r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"


def _find_format_index(formats: Sequence[PiiFormat], value: Column) -> Column:
    """Return the index of the first format that matches and validates the value, or null if none does."""
    matching_indices = (
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.valid(value), index))
        for index, fmt in enumerate(formats)
    )
    return F.coalesce(*matching_indices)


def _build_replacement(
    formats: Sequence[PiiFormat],
    value: Column,
    format_index: Column,
    key: str,
    restore: bool,
) -> Column:
    def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(format_index == index, build_expr(fmt))
                for index, fmt in enumerate(formats)
            )
        )

    kind = dispatch_by_format(lambda fmt: F.lit(fmt.kind))
    fields = dispatch_by_format(lambda fmt: fmt.fields(value))
    permuted = let(
        fields, lambda bound: permute(bound, F.concat(F.lit(key), kind), restore)
    )
    pseudonym = let(
        permuted, lambda bound: dispatch_by_format(lambda fmt: fmt.write(value, bound))
    )
    return F.struct(
        kind.alias("kind"),
        F.when(format_index.isNull(), value).otherwise(pseudonym).alias("pseudonym"),
    )


def pseudonymize_text(
    text: Column, key: str, day_first: bool = False, restore: bool = False
) -> Column:
    """Return a struct of the rewritten ``text`` and its ``pseudonyms``, each with its ``kind``, in order of appearance."""
    if not key:
        raise ValueError("pseudonyms need a key")
    formats = build_pii_formats(day_first)
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    candidate_pattern = (
        f"{LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){RIGHT_BOUNDARY}"
    )

    def replace_value(value: Column) -> Column:
        return let(
            _find_format_index(formats, value),
            lambda index: _build_replacement(
                formats, value, index, key_digest, restore
            ),
        )

    def rewrite_line(line: Column) -> Column:
        def with_replacements(replacements: Column) -> Column:
            rewritten = F.when(
                F.size(replacements) > 0,
                replace_matches(line, candidate_pattern, replacements["pseudonym"]),
            ).otherwise(line)
            return F.struct(rewritten.alias("line"), replacements.alias("found"))

        # Most lines cannot contain PII, and the prefilter rules them out far more cheaply than the full regex.
        search_text = F.when(line.rlike(PII_PREFILTER_PATTERN), line).otherwise("")
        return let(
            F.transform(matches(search_text, candidate_pattern), replace_value),
            with_replacements,
        )

    def combine_lines(lines: Column) -> Column:
        new_text = F.when(text.isNotNull(), F.array_join(lines["line"], "\n"))
        pseudonyms = F.filter(
            F.flatten(lines["found"]),
            lambda replacement: replacement["kind"].isNotNull(),
        )
        return F.struct(new_text.alias("text"), pseudonyms.alias("pseudonyms"))

    return let(
        F.transform(F.split(text_or_empty(text), "\n"), rewrite_line), combine_lines
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    day_first: bool = False,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize PII in the text column and add a ``pseudonyms`` column, overwriting it if present.

    Values that fail validation, such as 30 February or a wrong check digit, are left unchanged, as is all
    other text; names and street addresses are not detected. ``day_first`` controls how ambiguous dates
    such as 03/04/2020 are parsed.

    Anyone with the key or access to the query plan can recover the values with ``restore``, though a
    restored date may be zero-padded or have its month spelled out. The exception is a value that was valid
    only under a fallback format, such as swapped day and month or the last four of five digit groups:
    its pseudonym may be valid under both formats and restore incorrectly.

    Texts are never truncated. Rows are processed independently, so duplicate rows produce identical output.
    Null and empty texts are returned unchanged, with no pseudonyms. Empty input produces empty output.
    """
    result = pseudonymize_text(
        F.col(text_column).cast("string"), key, day_first, restore
    )
    renamed = let(
        result,
        lambda bound: F.struct(
            bound["text"].alias(text_column), bound["pseudonyms"].alias("pseudonyms")
        ),
    )
    return with_struct_fields(docs, renamed)
