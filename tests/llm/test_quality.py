import random
import re
from collections import Counter

from streamtally.llm.quality import WORD_PATTERN, clean_documents
from streamtally.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    split_words,
)
from tests.support import load_rows, get_physical_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "A\t",
        "🙂#",
        "\n",
        " \n",
        "\r\n",
        "\xa0",
        "<|>\x0c",
        "\x85\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 100_000),
        "a " * 100_000,
        "a b c",
        "a a a a",
    ]
    texts += [
        f"{generate_text(3, 15)} {generate_text(4, n_unique)} {generate_text(3, 15)}"
        for n_unique in (29, 30)
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(150)
    ]
    docs = [*enumerate(texts), (None, texts[9]), (10, texts[10])]
    result = clean_documents(documents(spark, docs)).select("doc_id", *METRIC_COLUMNS)
    assert sorted_rows(result) == sorted_rows(
        (doc_id, *expected_metrics(text)) for doc_id, text in docs
    )


def test_filters_lines_then_rejects_documents_with_too_much_removed(spark):
    junk_lines = [
        "Home | News | Contact",
        "Read more...",
        "We use cookies to help you.",
        "BUY!! NOW!! $$$",
        "tags cats dogs",
    ]
    valid_lines = [
        generate_text(1, 120),
        "",
        "It costs $5 & more! See example.org",
        '"Is it so?"',
        "東京です。",
    ]
    mixed_lines = [junk_lines[0], *valid_lines[:2], *junk_lines[1:], *valid_lines[2:]]
    docs = [
        (1, "\n".join(mixed_lines)),
        (2, "\n".join([generate_text(2, 31), *junk_lines])),
        (3, None),
    ]
    cleaned_df = clean_documents(documents(spark, docs))
    removed_count_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    ]
    assert sorted_rows(
        cleaned_df.select(
            "doc_id",
            "base_failed",
            "kept",
            "clean_text",
            *removed_count_columns,
            "lines",
        )
    ) == [
        (1, False, True, "\n".join(valid_lines), 2, 1, 2, "mine"),
        (2, False, False, generate_text(2, 31), 2, 1, 2, "mine"),
        (3, True, False, None, 0, 0, 0, "mine"),
    ]


def test_verdicts_match_labels(spark, small_dir):
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, small_dir).collect()}
    labelled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in load_rows(small_dir, "labels")
    ]
    assert all(
        verdict.kept == (bool(quality) and not verdict.base_failed)
        for quality, verdict in labelled_verdicts
    )


def test_filter_plan_has_no_shuffle_or_python_udf_and_tokenizes_once(spark, small_dir):
    plan = get_physical_plan(quality_verdicts(spark, small_dir).where("kept"))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1


def test_empty_table(spark, empty_dir):
    assert quality_verdicts(spark, empty_dir).collect() == []
