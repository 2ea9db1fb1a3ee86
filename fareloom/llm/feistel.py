"""A keyed Feistel permutation of integer tuples, implemented as a Spark SQL expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.llm.columns import let

FEISTEL_ROUNDS = 10
HASH_HEX_DIGITS = 12


def bounded_field(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a field whose value is permuted within ``[low, low + size)``. A size of one leaves it unchanged."""
    struct_fields = {"number": value, "low": F.lit(low), "size": F.lit(size)}
    return F.struct(
        *(column.cast("int").alias(name) for name, column in struct_fields.items())
    )


def permute(fields: Column, key: Column, inverse: bool = False) -> Column:
    """Permute the values of an array of bounded fields with an alternating Feistel network.

    The fields at even and odd indices form the two halves. Each round shifts one half, modulo its range
    sizes, by a SHA-256 hash of the key and the other half. Every round is invertible, so distinct tuples
    never collide, and every output stays within its range.
    """

    def apply_round(values: Column, round_index: Column) -> Column:
        def shift_value(seed: Column, value: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, HASH_HEX_DIGITS), 16, 10).cast(
                "bigint"
            )
            low = fields[index]["low"]
            size = fields[index]["size"]
            shifted = low + F.pmod(
                value - low + (-shift if inverse else shift), size
            ).cast("int")
            return F.when((index + round_index) % 2 == 0, shifted).otherwise(value)

        fixed_half = F.filter(
            values, lambda _, index: (index + round_index) % 2 == 1
        ).cast("array<string>")
        seed = F.sha2(
            F.concat_ws(
                "|", key, round_index, fields["size"].cast("array<string>"), fixed_half
            ),
            256,
        )
        return let(
            seed,
            lambda bound_seed: F.transform(
                values, lambda value, index: shift_value(bound_seed, value, index)
            ),
        )

    rounds = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=inverse))
    return F.aggregate(rounds, fields["number"].cast("array<int>"), apply_round)
