import numpy as np
import pytest

from streamtally.llm.paragraph_dedup import (
    band_keys,
    remove_repeated_passages,
    tune_bands,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lower_words,
    generate_text,
    build_shingles,
    similarity_groups,
    split_words,
)


def test_tuned_bands_have_high_recall_and_low_false_positive_rate():
    band_config = tune_bands(0.8)
    rng = np.random.default_rng(0)

    def collision_rate(n_shared, n_unique):
        tokens = rng.integers(
            0, 2**64, (3000, n_shared + 2 * n_unique), dtype=np.uint64
        )
        offsets = np.arange(3001) * (n_shared + n_unique)
        left_keys, right_keys = (
            band_keys(side.ravel(), offsets, band_config)
            for side in (tokens[:, n_unique:], tokens[:, :-n_unique])
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert collision_rate(80, 10) > 0.99
    assert collision_rate(20, 40) < 0.02


def test_tune_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, max_hashes=8)


def expected_remaining_words(docs):
    """Return the words left after brute-force deduplication, keyed by (doc_id, text)."""
    docs = sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0]))
    removed, seen, paragraphs = set(), set(), []
    for doc in docs:
        words, offset = lower_words(doc[1]), 0
        for start in range(len(words) - 49):
            if tuple(words[start : start + 50]) in seen:
                removed |= {(doc, pos) for pos in range(start, start + 50)}
            seen.add(tuple(words[start : start + 50]))
        for line in map(lower_words, (doc[1] or "").split("\n")):
            paragraphs += [
                (doc, range(offset, offset + len(line)), build_shingles(line))
            ] * (len(line) >= 50)
            offset += len(line)
    for index, group in enumerate(
        similarity_groups([shingles for _, _, shingles in paragraphs])
    ):
        doc, positions, _ = paragraphs[index]
        removed |= {(doc, pos) for pos in positions if group != index}
    return {
        doc: [
            word
            for pos, word in enumerate(split_words(doc[1]))
            if (doc, pos) not in removed
        ]
        for doc in docs
    }


def test_dedup_matches_brute_force(spark):
    paragraph = generate_text(1, 400)
    passage = generate_text(2, 50)
    long_text = generate_text(3, 20_000)
    edited_text = " ".join(
        "x" if pos % 45 == 44 else word
        for pos, word in enumerate(generate_text(9, 94).split())
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 200),
        f"{paragraph}\n\n{paragraph.upper()}\nThe end.",
    ]
    texts += [
        f"{generate_text(seed, 60)}\n{replace_random_words(paragraph, seed, seed % 3)}\n{generate_text(-seed, 9)}"
        for seed in range(10, 40)
    ]
    texts += [
        f"{generate_text(seed, 70)} {passage} {generate_text(seed + 100, 70)}"
        for seed in range(40, 60)
    ]
    texts += [
        f"{generate_text(seed, 70)} {generate_text(4, 49)} {generate_text(seed + 100, 70)}"
        for seed in range(60, 70)
    ]
    texts += [
        passage.replace(". ", ".\n"),
        f"{generate_text(5, 60)} and {generate_text(5, 60)}",
        generate_text(9, 94),
        edited_text,
    ]
    docs = [*enumerate(texts), (None, paragraph), (11, texts[11]), (42, texts[42])]
    expected = expected_remaining_words(docs)
    text_by_id = dict(docs)

    rows = remove_repeated_passages(documents(spark, docs)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        original = text_by_id[row.doc_id]
        assert split_words(row.text) == expected[row.doc_id, original]
        assert (
            row.n_words
            == len(split_words(original))
            == row.n_removed_words + len(split_words(row.text))
        )
        assert row.n_removed_words or row.text == (original or "")
    cleaned = {row.doc_id: row.text for row in rows}
    assert cleaned[13] == f"{generate_text(11, 60)}\n{generate_text(-11, 9)}"
    assert cleaned[43] == f"{generate_text(41, 70)} {generate_text(141, 70)}"
    assert cleaned[None] == ""


def test_removes_near_duplicate_without_long_exact_match(spark):
    words = generate_text(1, 98).split()
    near_duplicate = " ".join([*words[:49], "changed", *words[50:]])
    rows = remove_repeated_passages(
        documents(spark, [(1, " ".join(words)), (2, f"{near_duplicate}\nOwn words.")])
    ).collect()
    assert sorted((row.doc_id, row.n_removed_words, row.text[:10]) for row in rows)[
        1
    ] == (2, 98, "Own words.")


def test_min_length_applies_across_consecutive_short_paragraphs(spark):
    def generate_lines(seed, *sizes):
        return [
            generate_text(100 * seed + index, size) for index, size in enumerate(sizes)
        ]

    def replace_word(line, pos, replacement="changed"):
        return " ".join(
            replacement if index == pos else word
            for index, word in enumerate(line.split())
        )

    near_match = generate_lines(1, 25, 25)
    middle_edit = generate_lines(2, 30, 30, 30)
    first_edit = generate_lines(3, 30, 30)
    short_lines = generate_lines(4, *[6] * 12)
    too_short = generate_lines(5, 25, 24)
    non_adjacent = generate_lines(6, 30, 30)
    rewritten = generate_lines(7, 30, 30)
    removed_cases = [
        (near_match, [replace_word(line, 24) for line in near_match]),
        (
            middle_edit,
            [middle_edit[0], replace_word(middle_edit[1], 15), middle_edit[2]],
        ),
        (first_edit, [replace_word(first_edit[0], 15), first_edit[1]]),
        (
            short_lines,
            [
                *short_lines[:6],
                replace_word(short_lines[6], 3, "two more"),
                *short_lines[7:],
            ],
        ),
    ]
    retained_cases = [
        (too_short, too_short),
        (non_adjacent, [non_adjacent[0], generate_text(8, 30), non_adjacent[1]]),
        (rewritten, [rewritten[0], replace_word(replace_word(rewritten[1], 8), 18)]),
    ]
    docs, expected = [], {}
    for index, (original, duplicate) in enumerate(removed_cases + retained_cases):
        for doc_id, passage in [(10 + index, original), (20 + index, duplicate)]:
            head, tail = generate_lines(doc_id, 3, 2)
            docs.append((doc_id, "\n".join([head, *passage, tail])))
            expected[doc_id] = (
                f"{head}\n{tail}"
                if 20 <= doc_id < 20 + len(removed_cases)
                else docs[-1][1]
            )
    # Matches at the end of one document and the start of the next do not count as consecutive.
    docs += [(30, non_adjacent[0]), (31, non_adjacent[1])]
    expected |= dict(docs[-2:])
    assert {
        row.doc_id: row.text
        for row in remove_repeated_passages(documents(spark, docs)).collect()
    } == expected


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
