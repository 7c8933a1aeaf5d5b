import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm import jaccard_blocks, jaccard_tiles
from threadlens.llm.incidence import count_overlaps
from threadlens.llm.jaccard import drop_near_duplicates, jaccard_components
from threadlens.llm.tasks import map_groups


def brute_force_components(texts, n=5, threshold=Fraction(4, 5)):
    """Map each text's index to (n_shingles, component_id, n_links) by comparing all pairs."""
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            }
        )
    component_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            if min_id != max_id:
                component_ids = [
                    min_id if label == max_id else label for label in component_ids
                ]
    return dict(enumerate(zip(map(len, shingle_sets), component_ids, link_counts)))


def collect_components(docs, **options):
    return {
        doc_id: tuple(row[1:])
        for doc_id, row in collect_by_id(jaccard_components(docs, **options)).items()
    }


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        replacement = rng.choice([[], ["a"], ["b"]])
        words[position : position + rng.randint(0, 1)] = replacement
    return " ".join(words)


def generate_overlapping_texts(seed):
    """Generate duplicates, a large near-duplicate cluster, chained edits and shared boilerplate."""
    rng = random.Random(seed)
    base_text = generate_prose(rng, 90)
    boilerplate = [generate_prose(rng, rng.randint(8, 60)) for _ in range(4)]
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(300)]
    texts.append(generate_prose(rng, 120))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for _ in range(150):
        shared_lines = rng.sample(boilerplate, rng.randint(1, 3))
        texts.append(
            "\n".join([*shared_lines, generate_prose(rng, rng.randint(0, 12))])
        )
    texts += [generate_prose(rng, rng.randint(1, 7)) for _ in range(60)]
    texts += [text.upper() for text in rng.sample(texts, 30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n", "threshold", "panel_rows"),
    [(5, Fraction(4, 5), 40), (2, Fraction(1, 2), 768)],
)
def test_components_and_link_counts_match_brute_force(spark, n, threshold, panel_rows):
    texts = generate_overlapping_texts(n)
    actual = collect_components(
        create_documents_df(spark, texts),
        n=n,
        threshold=float(threshold),
        panel_rows=panel_rows,
    )
    assert actual == brute_force_components(texts, n, threshold)


@pytest.mark.parametrize("panel_rows", [10, 60])
def test_tile_pruning_preserves_components(spark, monkeypatch, panel_rows):
    monkeypatch.setattr(jaccard_blocks, "BUCKET_ENTRIES", 500)
    texts = generate_overlapping_texts(panel_rows)
    deduplicated = collect_by_id(
        drop_near_duplicates(create_documents_df(spark, texts), panel_rows=panel_rows)
    )
    assert deduplicated.keys() == {
        component_id for _, component_id, _ in brute_force_components(texts).values()
    }


def test_core_and_non_core_links_match_brute_force(spark):
    rng = random.Random(6)
    base_text = generate_prose(rng, 200)
    originals = [
        base_text,
        apply_random_edits(rng, base_text, 7),
        generate_prose(rng, 150),
    ]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6))
        for _ in range(450)
    ]
    assert collect_components(
        create_documents_df(spark, texts), panel_rows=25
    ) == brute_force_components(texts)


def test_dense_cluster_links_are_counted_without_pairwise_multiplication(
    spark, monkeypatch
):
    multiplied_row_counts = []

    def map_groups_spy(df, keys, *args):
        multiplied_row_counts.append(df.count() if "low" in keys else 0)
        return map_groups(df, keys, *args)

    monkeypatch.setattr(jaccard_tiles, "map_groups", map_groups_spy)
    text = " ".join(f"w{n}" for n in range(104))
    # The last text shares 100 of 125 shingles with each of the others, exactly at the threshold.
    texts = [
        *(f"{text} v{n}" for n in range(2_000)),
        text + "".join(f" x{n}" for n in range(24)),
    ]
    actual = collect_components(create_documents_df(spark, texts), panel_rows=50)
    assert {row[1:] for row in actual.values()} == {(0, 2_000)}
    assert sum(multiplied_row_counts) < 2_100


def test_edge_case_texts_long_texts_and_threshold_boundary(spark):
    words = [f"w{n}x" for n in range(15)]
    # A Jaccard similarity of 8/10 meets the threshold; 8/11 does not.
    boundary_texts = [
        " ".join(words[:12]),
        " ".join(words[:14]),
        "p q r " + " ".join(words[:12]),
    ]
    case_variants = ["É a", "é a", "É\tA"]
    texts = [
        *boundary_texts,
        *case_variants,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT + " and one more",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "n_shingles digest block copies component_id"
    )
    actual = collect_components(docs)
    assert actual == brute_force_components(texts)
    assert [actual[n][1] for n in range(6)] == [0, 0, 2, 3, 4, 3]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (-3, "A B"),
        (5, None),
        (5, "z"),
        (6, ""),
        (8, ""),
        (None, "q"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "id row count"
    )
    deduplicated = collect_by_id(drop_near_duplicates(docs))
    assert {doc_id: row.text for doc_id, row in deduplicated.items()} == {
        -3: "A B",
        5: "z",
        6: "",
        8: "",
    }
    assert deduplicated[5][2:] == ("mine", "mine", "mine")


def test_empty_table(spark):
    assert collect_components(create_documents_df(spark, [])) == {}


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(create_documents_df(spark, []), threshold=0)


set_lists = st.lists(st.sets(st.integers(-40, 40), max_size=9), max_size=50)


@settings(deadline=None, max_examples=60)
@given(set_lists, set_lists)
def test_count_overlaps_matches_set_intersection_sizes(left, right):
    arrays = (
        pa.array(map(list, panel), pa.list_(pa.int64())) for panel in (left, right)
    )
    assert count_overlaps(*arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
