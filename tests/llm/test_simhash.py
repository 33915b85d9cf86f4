"""Tests for SimHash fingerprints and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from barcast.llm import queries, simhash, tables
from barcast.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from tests.support import values


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius):
    components = {value: {value} for _, value in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        min(
            (n for n, v in fingerprints if v in components[value] and n is not None),
            default=None,
        )
        for _, value in fingerprints
    ]


def test_query_matches_reference_implementation(spark, tmp_path):
    near_duplicates = [
        (n, f"{generate_text(900, n % 3)} {generate_text(n // 3, n)}")
        for n in range(30)
    ]
    rows = [
        *near_duplicates,
        (40, "One Two"),
        (41, "one\x0btwo"),
        (42, "É one\xa0two x y"),
        (43, "a b c d"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (n, f"{value:016x}", component_id)
        for (n, value), component_id in zip(
            fingerprints, reference_components(fingerprints, 2)
        )
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(queries.simhash_dedup(spark, str(tmp_path))) == sort_rows(expected)


@pytest.mark.parametrize(
    ("radius", "slice_size", "broadcast_values"), [(2, 20_000, 10**6), (3, 40, 0)]
)
def test_components_match_reference_for_skewed_buckets_and_long_chains(
    spark, monkeypatch, radius, slice_size, broadcast_values
):
    rng = random.Random(radius)

    def flip_bits(value, num_bits):
        return value ^ sum(
            -(2**63) if bit == 63 else 1 << bit
            for bit in rng.sample(range(64), num_bits)
        )

    chain = [-12345]
    while len(chain) < 40:
        chain.append(flip_bits(chain[-1], radius))
    dense_cluster = [
        flip_bits(0x0F0F0F0F0F0F0F0F, rng.randint(2, 5)) for _ in range(900)
    ]
    fingerprints = list(enumerate(chain + dense_cluster))
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    monkeypatch.setattr(simhash, "TILE", 16)
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", broadcast_values)
    components_df = find_near_duplicates(
        make_documents(spark, [(n, str(v)) for n, v in fingerprints]),
        3,
        radius,
        slice_size=slice_size,
    )
    assert values(components_df, "doc_id", "component_id") == list(
        enumerate(reference_components(fingerprints, radius))
    )


def test_keeps_one_row_per_component_with_all_columns(spark):
    docs_df = make_documents(
        spark,
        [
            (2, generate_text(2000, 1)),
            (1, generate_text(2000, 1).upper()),
            (3, generate_text(2000, 2)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (901,),
        (904,),
        (905,),
        (None,),
    ]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
