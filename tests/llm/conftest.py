import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_documents, generate_text

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """kept score size shard slot group label draw count held_out n_words probability ids start high low root
    component_id bucket part row vector rank grade has_text carried_0 n_dimensions a.b""".split()


def write_data_dir(data_dir, **tables):
    """Write each table to ``data_dir`` with the conflicting columns appended. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array([column] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Data directory of edge-case documents, with nulls in every other schema column too."""
    documents = [
        (*document, ["south", None, "east"][n % 3], None)
        for n, document in enumerate(edge_case_documents())
    ]
    documents += [(20 + n, generate_text(20 + n, 50), "south", 0) for n in range(4)]
    labels = [(doc_id, 1, 0) for doc_id in (20, 21, 22, 23, 23, 999)] + [
        (doc_id, 0, 0) for doc_id in (1, 2, 4, 9, 10)
    ]
    labels += [(None, 1, 0), (6, None, 1), (7, 1, None)]
    embeddings = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [2, 1]),
        (None, [1, 1]),
        (20, None),
        (40, [0, 0]),
        (2, [None, 1]),
    ]
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_data_dir(
        data_dir, documents=documents, labels=labels, embeddings=embeddings
    )


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    """All sample documents as ``(doc_id, text)`` pairs."""
    arrow_table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))
