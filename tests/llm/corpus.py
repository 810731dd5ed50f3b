"""Small test corpora. All texts, pages and addresses are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

_SYLLABLES = "ka lo mi ne ru sa te vo pi da fu ge".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "n",
    "count",
    "draw",
    "host",
    "score",
    "copy",
    "part",
    "a.b",
)


def prose(seed, n_words):
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        rng.choice(_VOCABULARY) + separator for separator in separators
    ).strip()


def junk(seed, n_words):
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = prose(seed, n_words).split()
    variants = [word.upper() + "!!" for word in words], [word + "###" for word in words]
    return " ".join([*variants, words[:1] * n_words][seed % 3])


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}x{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def document(doc_id, text, source="web"):
    return doc_id, text, "en", source, None if text is None else len(text)


def edge_case_documents():
    """Return edge-case document rows.

    Covers nulls in every column, empty and long texts, duplicate rows and IDs, and source skew.
    """
    long_text = prose("long", 30_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        "É é \u00a0 日本語 \U0001f600",
    ]
    texts += [
        long_text,
        long_text,
        long_text + " end",
        "a\x0bb\x0cc\x1cd",
        "\0",
        "\0\0",
    ]
    rows = [
        document(i, text, [None, "web", "Z", "é"][i % 4])
        for i, text in enumerate(texts)
    ]
    rows += [
        document(100 + i, prose(i % 70, 20 + i % 70), f"s{i % 9 % 6}")
        for i in range(90)
    ]
    rows += [document(500, prose("again", 40))] * 3 + [
        document(500, prose("other", 40))
    ]
    rows += [
        document(None, prose("again", 40)),
        document(None, prose("alone", 9)),
        (None,) * 5,
    ]
    return rows + [document(-(2**63), prose(1, 21)), document(2**63 - 1, prose(2, 22))]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
