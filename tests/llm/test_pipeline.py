"""Test the pipeline end to end and every query on blank tables. Insults and keys are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm import queries
from ordermart.llm.segments import tokenizer_path
from tests.helpers import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_text(80, n) for n in range(90)]
    clean[0] += " password = 'correct-horse-battery'"
    toxic = [f"{generate_text(60, n)} blockhead, blockhead" for n in range(100, 130)]
    texts = [*clean, *toxic, clean[3], f"{clean[6]} postscript", *EDGE_CASE_TEXTS]
    docs_df = documents(
        spark, texts, sources=[["a", "b", None][n % 3] for n in range(len(texts))]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = make_df(
        spark, [(n, int(n >= 90)) for n in range(20, 110)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.ENCODING_TOKENIZER)))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(row.doc_id for row in result)
    assert not doc_counts.keys() & range(90, 122)
    assert doc_counts.keys() >= {0, 3, 6} and max(doc_counts.values()) == 2

    texts[0] = texts[0].replace("correct-horse-battery", "<SECRET>")
    assert all(tokenizer.decode(row.ids) == texts[row.doc_id] for row in result)
    source_words = [
        sum(
            doc_counts[n] * len(split_words(texts[n])) for n in doc_counts if n % 3 == s
        )
        for s in range(3)
    ]
    assert [count / sum(source_words) for count in source_words] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.02
    )


@pytest.fixture(scope="module", params=[0, 3], ids=["no rows", "only nulls"])
def blank_corpus(spark, tmp_path_factory, request):
    """Write tables that are empty or null except for IDs; return the directory and row count."""
    corpus_dir = tmp_path_factory.mktemp("blank-corpus")
    ids_df = spark.range(request.param)
    tables = {
        "documents": "doc_id long, text string, lang string, source string",
        "labels": "doc_id long, quality int, toxic int",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, ddl in tables.items():
        schema = StructType.fromDDL(ddl)
        ids_df.toDF(schema[0].name).to(schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir), request.param


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.source_mix,
            "size bigint, source_size bigint, target double, taken bigint",
        ),
        (queries.quality_rules, "n_words bigint, word_chars bigint, n_symbols bigint"),
        (queries.near_duplicates, "n_shingles bigint, component_id bigint"),
        (
            queries.secret_scan,
            "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string",
        ),
        (queries.toxicity_scores, "held_out boolean, score double, predicted int"),
        (queries.language_mixtures, "held_out boolean, lang_pred string, score double"),
        (
            queries.embedding_duplicates,
            "n_links bigint, component_id bigint, kept boolean",
        ),
        (queries.token_counts, "n_bytes bigint, n_tokens bigint, over_limit boolean"),
        (
            queries.bpe_round_trip,
            "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        ),
        (
            queries.perplexity_quality,
            "perplexity double, low double, high double, kept boolean",
        ),
        (corpus_pipeline.run, "ids array<int>"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_blank_tables_produce_expected_schema(spark, blank_corpus, query, columns):
    corpus_dir, row_count = blank_corpus
    result_df = query(spark, corpus_dir)
    assert ", ".join(map(" ".join, result_df.dtypes[1:])).startswith(columns)
    # Source mixing excludes documents with no words.
    assert len(result_df.collect()) == (
        0 if query is corpus_pipeline.run else row_count
    )
