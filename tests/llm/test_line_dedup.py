"""Tests for near-duplicate line removal."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reviewscope.llm import line_dedup, line_links
from reviewscope.llm.line_dedup import (
    LineSimilarity,
    compute_band_signatures,
    dedup_lines,
    build_shingle_sets,
)
from reviewscope.session import get_shared_folder
from tests.comparing import assert_rows, get_executed_plan
from tests.llm import made_up


def shingles(line: str, width: int = 5) -> set[str]:
    return {
        line[start : start + width] for start in range(max(len(line) - width + 1, 1))
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_keeps_first_line_per_component_matching_brute_force(spark):
    rng = random.Random(0)
    pool = [made_up.make_sentence(rng, rng.randint(3, 40)) for _ in range(40)] + [
        "短い行です。" * 6,
        "👍 ok",
        "",
        " ",
    ]
    docs = [
        [
            made_up.edited(rng, line, rng.choice([0, 0, 1]))
            for line in rng.choices(pool, k=5)
        ]
        for _ in range(60)
    ]
    lines = [
        (doc_id, pos, shingles(line))
        for doc_id, doc in enumerate(docs)
        for pos, line in enumerate(doc)
        if line.strip()
    ]
    components = made_up.classes(
        len(lines), lambda a, b: jaccard(lines[a][2], lines[b][2]) >= 0.8
    )
    removed = {line[:2] for i, line in enumerate(lines) if components[i] != i}
    assert any(lines[i][2] != lines[root][2] for i, root in enumerate(components))

    deduped = [
        [line for pos, line in enumerate(doc) if (doc_id, pos) not in removed]
        for doc_id, doc in enumerate(docs)
    ]
    result = dedup_lines(
        made_up.make_df(spark, made_up.make_rows(["\n".join(doc) for doc in docs]))
    )
    expected = [
        (doc_id, "\n".join(doc), 5, 5 - len(doc)) for doc_id, doc in enumerate(deduped)
    ]
    assert_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)


def test_removes_short_line_differing_by_one_middle_character(spark):
    line = "The quick brown fox jumps over a very lazy dog today."
    docs = made_up.make_df(
        spark, made_up.make_rows([line, line.replace("over", "ever")])
    )
    assert_rows(dedup_lines(docs).select("text", "n_removed"), [(line, 0), ("", 1)])


@pytest.mark.parametrize(
    "width, length", [(5, 22), (5, 67), (5, 697), (8, 25), (8, 70), (8, 700)]
)
def test_lsh_bands_have_high_recall_at_threshold(spark, width, length):
    rng = random.Random(length)
    num_edits = (length - width + 1) // 9
    # Shorter shingles need a larger alphabet to avoid duplicate shingles within a line.
    base_chars, edit_chars = (
        "".join(map(chr, range(start, start + 30 * (8 - width))))
        for start in (0x4E00, 0x5E00)
    )
    originals = [
        "".join(rng.choices("abcdefghé語👍" + base_chars, k=length)) for _ in range(600)
    ]
    lines = [
        line
        for original in originals
        for line in (
            original,
            original[:-num_edits]
            + "".join(rng.choices("UVWXYZ" + edit_chars, k=num_edits)),
        )
    ]
    assert jaccard(shingles(lines[0], width), shingles(lines[1], width)) == 0.8
    lines_df = spark.createDataFrame(list(enumerate(lines)), "id long, content string")
    signatures = compute_band_signatures(lines_df, LineSimilarity(shingle=width))
    buckets = {row.id: set(row.buckets) for row in signatures.collect()}
    assert sum(
        bool(buckets[i] & buckets[i + 1]) for i in range(0, len(lines), 2)
    ) >= 0.98 * len(originals)
    assert not any(buckets[i] & buckets[i + 2] for i in range(len(lines) - 2))


def test_shingles_are_character_based_and_short_line_is_one_shingle(spark):
    lines = [
        "tiny",
        "short",
        "exactly8",
        "👍é語abcdefg\r",
        "a" * 20,
        "".join(map(chr, range(40, 140))),
    ]
    result = build_shingle_sets(
        spark.createDataFrame(list(enumerate(lines)), "id long, content string"),
        LineSimilarity(),
    )
    assert_rows(
        result.select("id", F.size("elements")),
        enumerate(len(shingles(line)) for line in lines),
    )


def test_preserves_columns_and_drops_duplicate_rows_on_edge_cases(spark):
    docs = made_up.add_conflicting_columns(
        made_up.make_df(spark, made_up.make_edge_case_rows())
    ).withColumn("n_removed", F.lit("old"))
    result = dedup_lines(docs)
    assert result.columns == [
        *docs.columns,
        "n_lines",
    ] and "Python" not in get_executed_plan(result)
    assert_rows(
        result.drop("n_lines"), docs.withColumn("n_removed", F.lit(0)).distinct()
    )
    assert {row.n_lines for row in result.filter("text IS NULL").collect()} == {0}


def test_intermediate_tables_do_not_store_text(spark):
    rng = random.Random(0)
    alphabet = [chr(code) for code in range(0x4E00, 0x9000)]
    # Use random characters so the text does not compress, and enough of them to outweigh the Parquet footers.
    lines = ["".join(rng.choices(alphabet, k=8000)) for _ in range(300)]
    texts = [*lines, *(line[:-10] for line in lines)]
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(folder.rglob("*.parquet"))
    result = dedup_lines(made_up.make_df(spark, made_up.make_rows(texts)))
    assert_rows(result.select("doc_id", "text"), enumerate(lines + [""] * 300))
    bytes_written = sum(
        file.stat().st_size for file in set(folder.rglob("*.parquet")) - existing_files
    )
    assert 0 < bytes_written < len("".join(texts).encode()) / 5


@pytest.mark.parametrize("huge", [False, True])
def test_multi_pass_components_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, request, huge
):
    if huge:
        request.getfixturevalue("nothing_fits_broadcast")
    small_limits = {
        "_MEMBERS_PER_PART": 30,
        "_MAX_PARTS": 3,
        "_MIN_PASS_BITMAPS": 1,
        "_MIN_PASS_SHINGLES": 1,
    }
    for name, value in small_limits.items():
        monkeypatch.setattr(line_links, name, value)
    rng = random.Random(0)

    def make_hashes(count: int) -> list[int]:
        return [rng.getrandbits(64) - (1 << 63) for _ in range(count)]

    shared_prefix = make_hashes(60)
    original = make_hashes(100)
    chain_hashes = make_hashes(200)
    dissimilar = [shared_prefix + make_hashes(25) for _ in range(100)] + [
        make_hashes(4000) for _ in range(8)
    ]
    at_threshold = [
        base[:size]
        for base in map(make_hashes, (1250, 2500, 5000))
        for size in (None, len(base) * 4 // 5)
    ]
    chain = [chain_hashes[10 * i : 90 + 10 * i] for i in range(6)]
    shingle_sets = [
        *at_threshold,
        *dissimilar,
        *chain,
        *(rng.sample(original, 96) for _ in range(70)),
    ]
    rows = [
        (line_id, elements, [int(line_id < 2)])
        for line_id, elements in enumerate(shingle_sets)
    ]
    lines = spark.createDataFrame(
        rows, "id long, content array<long>, buckets array<long>"
    )

    def to_elements(df):
        return df.withColumnRenamed("content", "elements")

    candidate_dfs = []
    original_verify = line_links.verified_links
    monkeypatch.setattr(
        line_links,
        "verified_links",
        lambda pairs, *args: candidate_dfs.append(pairs)
        or original_verify(pairs, *args),
    )
    sketches = line_links.build_parity_bitmaps(to_elements(lines)).join(
        lines.drop("content"), "id"
    )
    result = line_links.line_classes(sketches, lines.drop("buckets"), to_elements, 0.8)

    shingle_sets = list(map(set, shingle_sets))
    expected = made_up.classes(
        len(shingle_sets), lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    assert expected[:6] == [0, 0, 2, 2, 4, 4]
    assert_rows(
        result,
        [(line_id, root) for line_id, root in enumerate(expected) if line_id != root],
    )
    assert sum(pairs.count() for pairs in candidate_dfs) < 100


def test_computes_signatures_and_bitmaps_in_one_shingle_pass(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "line_classes", lambda sketches, *args: sketches)
    lines = spark.createDataFrame([(0, "one line of text")], "id long, content string")
    sketches = line_dedup._find_line_components(lines, LineSimilarity())
    assert {"buckets", "size", "word0", "wide"} <= set(sketches.columns)
    assert get_executed_plan(sketches).count("UTF-32") == 1


def test_signature_and_bitmap_plan_size_is_bounded(spark, capsys):
    lines = spark.createDataFrame([(0, "one line of text")], "id long, content string")
    compute_band_signatures(lines, LineSimilarity()).explain("formatted")
    plan_length = len(capsys.readouterr().out)
    assert 0 < plan_length < 200_000


def test_bitmaps_and_minhashes_cover_all_elements(spark):
    rng = random.Random(0)
    shingle_sets = [
        [rng.getrandbits(64) - (1 << 63) for _ in range(n)]
        for n in (1, 31, 32, 33, 1024, 1025, 5000)
    ]
    shingle_sets.append([-(1 << 63), *range(4100), (1 << 63) - 1])
    df = spark.createDataFrame(
        list(enumerate(shingle_sets)), "id long, elements array<long>"
    )
    rows = (
        line_links.build_parity_bitmaps(df, [str, "~{}".format]).orderBy("id").collect()
    )
    for row, elements in zip(rows, shingle_sets, strict=True):
        page_bits = ((len(elements) - 1) // 1024).bit_length()
        bitmap = [0] * 16
        wide_bitmap = [0] * (16 << page_bits)
        for element in elements:
            word_index = element >> 6 & 15
            page_index = (element + (1 << 63)) >> (64 - page_bits)
            bitmap[word_index] ^= 1 << (element & 63)
            wide_bitmap[16 * page_index + word_index] ^= 1 << (element & 63)
        assert (row.size, row.minima) == (
            len(elements),
            [min(elements), ~max(elements)],
        )
        assert [row[f"word{i}"] % (1 << 64) for i in range(16)] == bitmap
        assert [word % (1 << 64) for word in row.wide or []] == (
            wide_bitmap if page_bits else []
        )


def test_shuffles_few_bitmaps_to_singleton_buckets(spark, monkeypatch):
    rng = random.Random(0)
    # Use random letters so that only the injected near-duplicate shares a bucket with another line.
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80)) for _ in range(200)
    ]
    join_inputs, original_side = [], line_links._side
    monkeypatch.setattr(
        line_links,
        "_side",
        lambda df, *args: join_inputs.append(df) or original_side(df, *args),
    )
    result = dedup_lines(
        made_up.make_df(spark, made_up.make_rows([*texts, texts[0][:-1]]))
    )
    assert_rows(result.select("doc_id", "text"), enumerate([*texts, ""]))
    assert (
        0
        < max(df.count() for df in join_inputs)
        < len(texts) * LineSimilarity().bands / 5
    )


def test_verifies_each_pair_on_union_of_its_own_shingle_chunks(spark):
    chunks = [
        (0, [1, 2, 3]),
        (0, [3, 4, 5, 5]),
        (1, [1, 2, 2]),
        (1, [3, 4]),
        (2, [1, 2]),
        (2, [3]),
        (2, [4, 6, 1]),
    ]
    lines = spark.createDataFrame(chunks, "id long, content array<long>")
    pairs = spark.createDataFrame(
        [(0, 1, 9), (0, 2, 10), (1, 2, 9)], "a long, b long, shingles int"
    )
    links = line_links.verified_links(
        pairs, lines, lambda df: df.withColumnRenamed("content", "elements"), 0.8
    )
    assert_rows(links, [(0, 1), (1, 2)])


def test_minhash_and_bitmap_aggregations_avoid_object_hash_aggregate(spark):
    lines = spark.createDataFrame([(0, "one line of text")], "id long, content string")
    plan = get_executed_plan(compute_band_signatures(lines, LineSimilarity()))
    object_aggregates = [
        node for node in plan.splitlines() if "ObjectHashAggregate" in node
    ]
    assert object_aggregates and not any(
        "min(" in node or "bit_xor(" in node for node in object_aggregates
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(made_up.make_df(spark, [])).count() == 0
