"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "rank",
    "row",
    "gone",
    "removed",
    "kept",
    "words",
    "count",
    "component_id",
    "a.b",
]


def make_unique_text(seed, n_words):
    """Generate text from a large synthetic vocabulary, so different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvzñß" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_repetitive_text(seed, n_words, vocabulary="abc"):
    """Generate text from a tiny vocabulary, so passages frequently repeat and overlap."""
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  ÉTÉ été İI ſ K\u212a\u00a0no-break\u2003em \x1c\x85 日本 語 😀😀\x00nul  \r\n",
    "it's <|endoftext|>  <|endoftext|> a. b,c  \n\n\n  d!!! e\u0301 \u0301f 12 345 ",
    "same line here\nsame line here\n \n \nx\nx",
    "la " * 300,
    "x" * 20_000,
    make_unique_text("long", 30_000),
]


def make_corpus(*texts):
    """Return `texts` followed by the edge cases, keyed by non-contiguous IDs that start negative."""
    return {7 * i - 10: text for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])}


def make_documents_df(spark, texts):
    """Build a DataFrame from `{doc_id: text}` with edge cases that operators must handle.

    The result is shuffled and includes conflicting column names, a null ID, an exact duplicate row,
    and rows that reuse an ID with a null text and a text that sorts after the original.
    """
    rows = list(texts.items())
    if rows:
        doc_id, text = next(row for row in rows if row[1])
        rows += [(None, text), (doc_id, text), (doc_id, None), (doc_id, text + " more")]
    random.Random(0).shuffle(rows)
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [(*row, *CONFLICTING_COLUMNS[:-1], None) for row in rows]
    return spark.createDataFrame(
        rows, f"doc_id bigint, text string, {extra_schema}"
    ).coalesce(3)


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by `doc_id`, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
