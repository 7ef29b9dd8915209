"""Test the built-in corpus queries on sample tables with synthetic duplicates and edge cases."""

import hashlib
import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tidecast.llm import queries, queries_sql
from tidecast.llm.__main__ import main

FAKE_SECRET_KEY = "0123456789abcdef"
LICENSE_TEXT = "CC-BY or the MIT License; all RIGHTS reserved"


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in ("documents", "embeddings", "pages", "benchmark")
    }
    texts = [None, "", f"é token={FAKE_SECRET_KEY} pwd: k9#Vt2qLw", LICENSE_TEXT]
    rng = np.random.default_rng(0)
    base_row = tables["embeddings"].to_pylist()[0]
    copied_page = tables["pages"].to_pylist()[0]
    extra_rows = {
        "documents": [{"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)],
        "embeddings": [
            base_row
            | {
                "vec_id": -n,
                "embedding": rng.normal(base_row["embedding"], 0.01).astype("f4"),
            }
            for n in range(1, 6)
        ],
        "pages": [
            {"page_id": -1},
            {"page_id": -2, "html": ""},
            copied_page | {"page_id": -3},
        ],
        "benchmark": [{"item_id": -1}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        extra_table = pa.Table.from_pylist(extra_rows[name], table.schema)
        pq.write_table(pa.concat_tables([table, extra_table]), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_similarity_joins_match_reference_sql(spark, folder, query, statement):
    actual = query(spark, folder).toArrow()
    assert actual["n_links"].to_numpy().any()
    assert_same_rows(actual, run_sql(statement, folder))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.benchmark_matches, queries_sql.BENCHMARK_MATCHES),
    ],
    ids=["archives", "search"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_same_rows(query(spark, folder), run_sql(statement, folder))


def test_page_texts_extracts_article_blocks(spark, folder):
    pages = queries.read_corpus(spark, folder, "pages")
    for page in queries.page_texts(spark, folder).join(pages, "page_id").collect():
        article = "".join(
            re.findall("<article>(.*)</article>", page.html or "", re.DOTALL)
        )
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected = "\n".join(filter(None, blocks))
        assert (page.text, page.n_chars) == (expected, len(expected))


def test_source_mix_upsamples_to_150_percent_with_cyclic_weights(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    sampled = Counter()
    for row in rows:
        sampled[row.source] += row.taken
        assert row.taken <= 2 * row.size
    sources = sorted(
        {(row.source, row.source_size, row.target) for row in rows if row.source}
    )
    assert sum(sampled.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows), abs=len(sampled)
    )
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    scale = max(target / weight for (*_, target), weight in zip(sources, weights))
    for (source, size, target), weight in zip(sources, weights):
        assert target == pytest.approx(min(scale * weight, 2 * size))
        assert abs(sampled[source] - target) <= 0.5


def test_secrets_digest_covers_only_known_formats(spark, folder):
    rows = {
        row.doc_id: row[1:] for row in queries.document_secrets(spark, folder).collect()
    }
    known_spans = "assign:2:24,hex:8:24"
    assert rows[-3] == (
        1,
        0,
        1,
        hashlib.sha256(known_spans.encode()).hexdigest(),
        f"{known_spans},credential:30:39",
    )
    assert rows[-1] == rows[-2] == (0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_core_notices_are_counted_separately(spark, folder):
    rows = {
        row.doc_id: row[1:]
        for row in queries.document_licenses(spark, folder).collect()
    }
    assert rows[-4] == (9, 2, 0, 6, "cc-by,reserved", "cc-by,mit,reserved", 1.0)
    assert rows[-1] == rows[-2] == (0, 0, None, None, "", "", 0.0)


def test_known_secret_formats_and_core_notices_match_regex_reference(spark, data_root):
    folder = str(data_root / "sf0.01")
    assign_regex = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    formats = {"assign": (assign_regex, 12), "access": ("(AKIA[A-Z0-9]+)", 18)}
    formats["hex"] = ("([0-9a-f]+)", 16)
    secrets, licenses = (
        {row.doc_id: row for row in query(spark, folder).collect()}
        for query in (queries.document_secrets, queries.document_licenses)
    )
    for doc in queries.read_corpus(spark, folder).collect():
        spans = sorted(
            (match.start(), format_index, f"{kind}:{match.start()}:{match.end()}")
            for format_index, (kind, (pattern, min_length)) in enumerate(
                formats.items()
            )
            for match in re.finditer(pattern, doc.text or "", re.ASCII)
            if len(match[1]) >= min_length
        )
        serialized = ",".join(span for *_, span in spans)
        assert (
            secrets[doc.doc_id].base_sha256
            == hashlib.sha256(serialized.encode()).hexdigest()
        )

        words = re.findall(rb"[a-z0-9\x80-\xff]+", (doc.text or "").encode().lower())
        phrases = [phrase.encode().split() for phrase in queries.CORE_NOTICES]
        positions = [
            i for i in range(len(words)) for p in phrases if words[i : i + len(p)] == p
        ]
        bounds = min(positions, default=None), max(positions, default=None)
        assert licenses[doc.doc_id][1:5] == (len(words), len(positions), *bounds)
    assert any(row.n_assign for row in secrets.values())
    assert any(row.n_base for row in licenses.values())


def test_query_runs_from_cli(spark, folder, output):
    main(["document-licenses", "--data", folder, "--output", output.root])
    n_documents = queries.read_corpus(spark, folder).count()
    assert spark.read.parquet(output.path("document_licenses")).count() == n_documents
