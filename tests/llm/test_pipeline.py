"""End-to-end tests for the queries and the pipeline. The low-quality texts are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm import queries
from tests.llm.corpus import replace_words, generate_text

ID, TEXT = pa.int64(), pa.string()
TABLES = {
    "documents": {
        "doc_id": ID,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": ID,
    },
    "labels": {"doc_id": ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": ID, "text": TEXT},
    "pages": {"page_id": ID, "url": TEXT, "html": TEXT},
}
CHUNK_COLUMNS = "doc_id:bigint,piece:int,start:bigint,length:bigint"
PLACEMENT_COLUMNS = "ids_crc32:bigint,sequence_id:bigint,offset:bigint"
LEADING_COLUMNS = {
    corpus_pipeline.run: f"{CHUNK_COLUMNS},ids:binary,{PLACEMENT_COLUMNS}",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.packed_pieces: f"{CHUNK_COLUMNS},{PLACEMENT_COLUMNS}",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean",
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_removed:int",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
}


def write_tables(directory, **rows_by_table: list[tuple]) -> str:
    for name, columns in TABLES.items():
        records = [
            dict(zip(columns, row, strict=False)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    """Run all queries on empty tables in a thread pool, each in its own Spark session."""
    input_dir = write_tables(tmp_path_factory.mktemp("no_documents"))
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(query, spark.newSession(), input_dir)
            for query in LEADING_COLUMNS
        }


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(on_empty_tables, query):
    result_df = on_empty_tables[query].result()
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    assert result_df.collect() == []


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, tmp_path, monkeypatch
):
    benchmark_text = generate_text(500, 30)
    footer = generate_text(501, 40)
    long_text = generate_text(502, 3000)
    texts = {n: generate_text(n, 80) for n in range(60)}
    texts |= {n: generate_text(n, 80).replace(" ", "### ") for n in range(60, 90)}
    texts |= {
        100: None,
        101: "too short",
        102: "again and " * 60,
        110: f"{generate_text(110, 80)}\n{footer}",
        111: f"{generate_text(111, 80)}\n{replace_words(footer, 39)}",
        112: texts[0],
        120: long_text,
        121: long_text.replace(" ", "\t"),
        130: f"{generate_text(130, 80)} {benchmark_text} {generate_text(131, 5)}",
    }
    input_dir = write_tables(
        tmp_path,
        documents=[
            (n, text, None, "web", text and len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n < 60)) for n in range(10, 80)],
        benchmark=[(1, benchmark_text)],
    )
    stage_inputs = []

    def spy_on(stage):
        return lambda *args: stage_inputs.append(args[1].collect()) or stage(*args)

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_rows = corpus_pipeline.run(spark, input_dir).collect()

    doc_ids = [{row.doc_id for row in rows} for rows in [*stage_inputs, packed_rows]]
    dropped_ids = [
        before - after for before, after in zip(doc_ids, doc_ids[1:], strict=False)
    ]
    assert dropped_ids == [{*range(60, 90), 100, 101, 102}, {112}, {121}, {130}, set()]
    texts[111] = generate_text(111, 80)
    assert all(
        row == (n := row.doc_id, texts[n], None, "web", len(texts[n]))
        for row in stage_inputs[-1]
    )
