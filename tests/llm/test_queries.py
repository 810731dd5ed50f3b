"""Test the corpus queries on the sample tables."""

import html
import re
import zlib
from collections import Counter

import pytest

from staylens.llm import queries, queries_sql
from staylens.llm.tables import read_corpus_table
from tests.compare import assert_matches_sql, collect_rows

REFERENCE_SQL = {
    queries.jaccard_groups: queries_sql.JACCARD_GROUPS,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), REFERENCE_SQL[query], medium_dir)


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_corpus_table(spark, medium_dir, "pages").collect()
    assert sorted(collect_rows(queries.page_texts(spark, medium_dir))) == sorted(
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    )


def test_shards_cover_all_documents_and_are_balanced_by_bytes(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    assignments = queries.document_shards(spark, medium_dir).collect()
    sizes = Counter()
    assert sorted(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == sorted(
        (doc.doc_id, len(doc.text.encode()) + 8, zlib.crc32(doc.text.encode()))
        for doc in docs
    )
    for row in assignments:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(24))
    assert max(abs(n - sizes.total() / 24) for n in sizes.values()) <= max(
        r.size for r in assignments
    )
