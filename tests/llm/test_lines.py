"""Test edit distance and the line similarity join against full DP and brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product
from string import ascii_letters

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    get_physical_plan,
    random_text,
    without_broadcasts,
)
from tests.support import collect_multiset, create_df, collect_tuples
from windsock.llm import edit_join
from windsock.llm.edit_distance import (
    edit_distance,
    encode_fixed_width,
    distance_lower_bound,
    distance_upper_bound,
)
from windsock.llm.lines import EditLimit, dedup_lines, similar_lines
from windsock.sources.scratch import materialize

ALPHABET = "abé😀"


def reference_edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (first_char != second_char),
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice([*ALPHABET, "", ""])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_limit(first: str, second: str, limit: EditLimit) -> bool:
    max_edits = min(len(first), len(second)) // limit.chars_per_edit
    if limit.max_edits is not None:
        max_edits = min(max_edits, limit.max_edits)
    return (
        abs(len(first) - len(second)) <= max_edits
        and reference_edit_distance(first, second) <= max_edits
    )


def generate_mutated_lines(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in (1, 4, 9, 11, 19, 21, 34, 34)
    ]
    return [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_reference(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices(ALPHABET[: n % 3 + 2], k=n % 25)) for n in range(3000)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(2 * max_edits + 3)))
        for text in texts
    ]
    pairs_df = create_df(spark, {"a": "string", "b": "string"}, pairs)
    actual = collect_tuples(
        pairs_df,
        edit_distance(
            encode_fixed_width("a"), encode_fixed_width("b"), max_edits
        ).alias("d"),
    )
    distances = (reference_edit_distance(*pair) for pair in pairs)
    assert actual == [
        (distance if distance <= max_edits else None,) for distance in distances
    ]


@pytest.mark.parametrize("limit", [EditLimit(), EditLimit(2), EditLimit(3, 1)])
def test_join_finds_all_pairs_with_split_buckets(spark, limit):
    lines = generate_mutated_lines(1, 220)
    distinct_lines = [line for line in dict.fromkeys(lines) if line]
    expected = Counter(
        (line, earlier_line, reference_edit_distance(line, earlier_line))
        for line_no, line in enumerate(distinct_lines)
        for earlier_line in distinct_lines[:line_no]
        if is_within_edit_limit(line, earlier_line, limit)
    )
    assert len(expected) > 100
    assert (
        collect_multiset(
            similar_lines(create_documents_df(spark, lines), limit, block_lines=4)
        )
        == expected
    )


def test_dedup_removes_exact_and_near_duplicate_lines(spark):
    lines = (
        generate_mutated_lines(2, 240)
        + ["the footer of a third of all documents"] * 120
        + [" "] * 20
    )
    random.Random(2).shuffle(lines)
    lines_by_doc = [lines[start : start + 5] for start in range(0, len(lines), 5)]
    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(lines_by_doc):
        repeated_positions = []
        similar_positions = []
        retained_lines = []
        for position, line in enumerate(doc_lines):
            if line in seen:
                repeated_positions.append(position)
            elif any(
                is_within_edit_limit(line, earlier_line, EditLimit())
                for earlier_line in seen
            ):
                similar_positions.append(position)
            else:
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                5,
                tuple(repeated_positions),
                tuple(similar_positions),
            )
        )
    with without_broadcasts(spark):
        result = dedup_lines(
            create_documents_df(spark, map("\n".join, lines_by_doc)), block_lines=6
        )
        actual = collect_tuples(
            result, "doc_id", "text", "n_lines", "repeated_lines", "similar_lines"
        )
    assert sorted(actual) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))


def test_templated_lines_avoid_all_pairs_comparison(spark):
    rng = random.Random(4)
    template = "Order {:010x} was sent to customer {:010x}. Thank you for shopping with us today!"
    texts = [
        template.format(rng.getrandbits(40), rng.getrandbits(40)) for _ in range(20_000)
    ]
    near_duplicates = [text[:8] + text[9:40] + "#" + text[41:] for text in texts[:50]]
    docs = materialize(create_documents_df(spark, texts + near_duplicates), "orders")
    result = dedup_lines(docs).filter("text = ''")
    assert sorted(collect_tuples(result, "doc_id")) == [
        (n,) for n in range(20_000, 20_050)
    ]


def test_dedup_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = random_text(random.Random(3), 20_000)
    near_line, far_line = f"#{long_line[1:-1]}#", f"#{long_line[1:-2]}##"
    rows = [
        *edge_case_rows(),
        (10, long_line),
        (11, f"new\n{near_line}"),
        (12, far_line[:50_000] + far_line[50_003:]),
    ]
    expected = Counter((row[0], "new" if row[0] == 11 else row[1]) for row in rows)
    assert (
        collect_multiset(
            dedup_lines(create_documents_df(spark, rows), EditLimit(2)),
            "doc_id",
            "text",
        )
        == expected
    )
    expected = Counter(
        (row[0], {11: "new", 12: ""}.get(row[0], row[1])) for row in rows
    )
    assert (
        collect_multiset(
            dedup_lines(create_documents_df(spark, rows)), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("block_lines", [1, 256])
def test_edit_limit_scales_with_line_length(spark, block_lines):
    # Synthetic lines. Each "#" costs one edit; edits are evenly spaced or clustered at one end.
    rng = random.Random(5)
    mutations = [
        lambda line, n: re.sub("(.{8}).", r"\1#", line, count=n),
        lambda line, n: re.sub("(.{4})(.{5})", r"\1#\2", line, count=n),
        lambda line, n: "#" * n + line,
        lambda line, n: line + "#" * n,
    ]
    texts, expected = [], []
    for length, mutate, order, extra_edits in product(
        (19, 30, 59, 90, 162, 400, 1000, 4200), mutations, (1, -1), (0, 1)
    ):
        line = "".join(rng.choices(ascii_letters + ALPHABET, k=length))
        first, second = [line, mutate(line, length // 10 + extra_edits)][::order]
        texts += [first, second]
        expected += [
            first,
            second if (first + second).count("#") > length // 10 else "",
        ]
    result = dedup_lines(create_documents_df(spark, texts), block_lines=block_lines)
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(enumerate(expected))


def test_pairs_sharing_only_scattered_segments_are_pruned_before_verification(
    spark, monkeypatch
):
    # Synthetic lines of random letters that share short phrases at the same offsets.
    rng = random.Random(6)
    phrases = (
        "as it is:",
        "in a way:",
        "for that:",
        "so to us:",
        "and then:",
        "all over:",
    )
    texts = [
        "".join(
            phrase + "".join(rng.choices(ascii_letters, k=63)) for phrase in phrases
        )
        + "".join(rng.choices(ascii_letters, k=18))
        for _ in range(60)
    ]
    candidate_counts = []
    original_verify = edit_join._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(edit_join, "_verified", verify_spy)
    result = similar_lines(create_documents_df(spark, [*texts, f"#{texts[0]}"]))
    assert collect_tuples(result) == [(f"#{texts[0]}", texts[0], 1)]
    assert sum(candidate_counts) == 1


def test_small_tiles_and_waves_find_all_pairs_and_preserve_session_config(
    spark, monkeypatch
):
    rng = random.Random(7)
    base_lines = [
        "".join(rng.choices(ascii_letters, k=length)) for length in (63, 66, 70)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(9))
        for _ in range(70)
    ]
    lines = list(dict.fromkeys(lines))
    expected = Counter(
        (line, earlier_line)
        for line_no, line in enumerate(lines)
        for earlier_line in lines[:line_no]
        if is_within_edit_limit(line, earlier_line, EditLimit())
    )
    assert len(expected) > 100
    monkeypatch.setattr(edit_join, "_TILE_SEGMENTS", 50)
    monkeypatch.setattr(edit_join, "_WAVE_CHARS", 8000)
    original_conf = spark.conf.getAll
    assert (
        collect_multiset(
            similar_lines(create_documents_df(spark, lines)), "line", "earlier_line"
        )
        == expected
    )
    assert spark.conf.getAll == original_conf


def test_edit_distance_is_between_lower_and_upper_bounds(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(ALPHABET[: n % 4 + 1], k=n % 90)) for n in range(900)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.choice([0, 1, 5, 80])))
        for text in texts
    ]
    pairs += [("to be " * 20, "so be " * 20), ("x" + "a" * 600 + "y", "a" * 601)]
    distances = [reference_edit_distance(*pair) for pair in pairs]
    cases = [
        (*pair, max(d + rng.choice([-1, 0, 9]), 0)) for pair, d in zip(pairs, distances)
    ]
    cases_df = create_df(spark, {"a": "string", "b": "string", "edits": "int"}, cases)
    a, b, edits = map(col, cases_df.columns)
    bounds = collect_tuples(
        cases_df,
        distance_lower_bound(a, b).alias("low"),
        distance_upper_bound(a, b, edits).alias("high"),
    )
    for (low, high), distance, (*_, max_edits) in zip(
        bounds, distances, cases, strict=True
    ):
        assert low <= distance
        assert high is None or distance <= high <= max_edits
        if distance <= min(max_edits, 6):
            assert high == distance
    assert bounds[-2][0] == 20


def test_single_match_mode_stops_at_top_ranked_candidate(spark):
    base_line = "".join(random.Random(9).choices(ascii_letters, k=60))
    rows = [(n, f"{base_line[:n]}#{base_line[n + 1 :]}", 60) for n in range(40)]
    lines_df = create_df(
        spark, {"line_no": "bigint", "line": "string", "length": "int"}, rows
    )
    result = edit_join.find_similar_line_pairs(
        lines_df, EditLimit(), 256, every_pair=False
    )
    assert sorted(collect_tuples(result, "line_no")) == [(n,) for n in range(1, 40)]


def test_dedup_removes_line_when_only_lowest_ranked_candidate_matches(spark):
    # Synthetic lines. The false positives differ from `line` only above each code point's low byte.
    line = "".join(random.Random(10).choices(ascii_letters, k=200))
    false_positives = [
        "".join(chr(ord(char) + 256 * n) for char in line) for n in range(1, 25)
    ]
    texts = [*false_positives, re.sub("(.{9}).", r"\1#", line), line]
    result = dedup_lines(create_documents_df(spark, texts))
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(
        enumerate([*texts[:-1], ""])
    )


def test_join_finds_all_pairs_with_multi_pass_blocks(spark, monkeypatch):
    rng = random.Random(11)
    base_line = "".join(rng.choices(ascii_letters + ALPHABET, k=60))
    lines = list(
        dict.fromkeys(
            apply_random_edits(rng, base_line, rng.randrange(7)) for _ in range(40)
        )
    )
    expected = Counter(
        (line, earlier_line)
        for line_no, line in enumerate(lines)
        for earlier_line in lines[:line_no]
        if is_within_edit_limit(line, earlier_line, EditLimit())
    )
    assert len(expected) > 100
    monkeypatch.setattr(edit_join, "_TILE_SEGMENTS", 15)
    monkeypatch.setattr(edit_join, "_MAX_PASSES", 3)
    assert (
        collect_multiset(
            similar_lines(create_documents_df(spark, lines)), "line", "earlier_line"
        )
        == expected
    )


def test_segments_and_probes_share_one_shuffle(spark, monkeypatch):
    line = "".join(random.Random(12).choices(ascii_letters, k=200))
    shuffle_counts = []

    def materialize_spy(df, label):
        if label == "wave-pairs":
            df.collect()
            final_plan = (
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("Initial Plan")[0]
            )
            shuffle_counts.append(len(re.findall(r"- Exchange .*\btile#", final_plan)))
        return materialize(df, label)

    monkeypatch.setattr(edit_join, "materialize", materialize_spy)
    assert collect_tuples(
        similar_lines(create_documents_df(spark, [line, f"#{line}"]))
    ) == [(f"#{line}", line, 1)]
    assert shuffle_counts == [1]


def test_candidates_match_across_bands_in_either_order_unless_later_line_has_apart_flag(
    spark, monkeypatch
):
    rng = random.Random(13)
    rows, expected = [], set()
    for length, order, first_apart, second_apart in product(
        range(58, 70), (1, -1), (False, True), (False, True)
    ):
        line = "".join(rng.choices(ascii_letters + ALPHABET, k=length))
        first, second = [line, re.sub("(.{9})", r"\1#", line, count=length // 10)][
            ::order
        ]
        if not second_apart:
            expected.add((len(rows) + 1, len(rows)))
        rows.append((len(rows), first, len(first), first_apart))
        rows.append((len(rows), second, len(second), second_apart))
    lines_df = spark.createDataFrame(
        rows, "line_no bigint, line string, length int, apart boolean"
    )
    monkeypatch.setattr(edit_join, "_TILE_SEGMENTS", 60)
    monkeypatch.setattr(edit_join, "_MAX_PASSES", 1)
    candidates_df = edit_join._find_tiled_candidates(lines_df, EditLimit())
    assert collect_multiset(candidates_df, "line_no", "earlier_no") == Counter(expected)
