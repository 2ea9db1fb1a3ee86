import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from fareloom.llm import queries
from fareloom.llm.components import EDGE_SCHEMA, connected_components
from fareloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from fareloom.sources.scratch import scratch_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_only_columns_replaced,
    documents,
    in_order,
    prose,
    table,
    with_conflicting_columns,
)

NEAR_DUPLICATES = [
    {"doc_id": doc_id, "text": f"{prose(9, 1500)} ending{doc_id}"}
    for doc_id in (7, 5, 6)
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, set[int]]:
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for first, second in combinations(fingerprints, 2):
        if ((first ^ second) % 2**64).bit_count() <= max_distance and groups[
            first
        ] is not groups[second]:
            merged = groups[first] | groups[second]
            groups |= dict.fromkeys(merged, merged)
    return groups


def reference_components(rows: list[dict]) -> list[tuple]:
    fingerprints = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    groups = reference_groups({fingerprint for _, fingerprint in fingerprints}, 2)

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if doc_id is not None and other in groups[fingerprint]
            ),
            default=None,
        )

    return in_order(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    )


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert in_order(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_components(rows)
    assert {
        (row.component_id, row.component_size)
        for row in actual
        if row.doc_id in (5, 6, 7)
    } == {(5, 3)}


def test_sample_documents_match_brute_force(spark, small):
    rows = [
        row.asDict()
        for row in queries.read_table(spark, small.folder, "documents").collect()
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(rows)
    ]
    assert in_order(queries.near_duplicates(spark, small.folder).collect()) == expected


@pytest.mark.parametrize(("distance", "long_list"), [(2, 2), (3, 512)])
def test_splitting_large_buckets_preserves_all_links(
    spark, settings, distance, long_list
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 6)))
        for _ in range(500)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    expected = {
        fingerprint: min(group)
        for fingerprint, group in reference_groups(fingerprints, distance).items()
        if len(group) > 1
    }
    fingerprints_df = table(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    assert (
        dict(link_fingerprints(fingerprints_df, distance, long_list).collect())
        == expected
    )
    assert 50 < len(expected) < len(fingerprints)


def test_chain_spanning_multiple_batches_forms_one_component(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 30})
    chain = random.Random(2).sample(range(100), 100)
    with scratch_folder(spark) as folder:
        components_df = connected_components(
            table(spark, EDGE_SCHEMA, [*zip(chain, chain[1:]), (201, 200)]), folder
        )
        assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | {
            200: 200,
            201: 200,
        }


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    duplicate_id_rows = [
        {"doc_id": 3, "text": prose(8, 50)},
        {"doc_id": 3, "text": prose(8, 50).upper()},
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES + duplicate_id_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(
        [None, 3, 5, 1000, *range(1003, 1009), 1100, 1100]
    )
    assert_only_columns_replaced(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
