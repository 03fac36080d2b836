"""Binary storage for a tokenised corpus, with random access to individual tokens.

A store is a directory containing `data/*.dac` and a Parquet `manifest`. The manifest lists the
files in `doc_id` order, with the corpus offset of each file's first token. It is committed last
and only listed files are read, so orphan files from failed task attempts are ignored.

File layout (little-endian):

    magic       b"TOKDAC01"
    n           number of documents          int64
    doc_ids     n values; 0 where null       int64
    ends        n token offsets              int64
    has_id      validity mask for doc_ids    uint8, padded to eight bytes
    tokens      see `addressable_codes`
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
)

from faretide import filesystem
from faretide.llm.addressable_codes import DirectlyAddressableCodes, encode
from faretide.llm.arrays import (
    Batches,
    binary_array,
    rebatch_by_size,
    list_array,
    lengths_to_offsets,
)
from faretide.llm.documents import map_batches, shuffle_partitions, select_texts
from faretide.llm.prefix_sums import with_prefix_sums
from faretide.llm.stores import resolve_filesystem
from faretide.llm.tokenizing import CorpusTokenizer
from faretide.scratch import materialize, scope

FILE_TOKENS = 8 << 20

_MAGIC = b"TOKDAC01"
_PART_BYTES = 1 << 20
_MAX_PARTS_IN_FLIGHT = 20
_READ_TOKENS = 1 << 20


def write_texts(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int | None = None,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenise whole texts with a `tokenizers` JSON file and write them as `write_ids` does."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Batches) -> Batches:
        tokenizer = CorpusTokenizer(tokenizer_json)
        stream = rebatch_by_size(batches, _PART_BYTES)
        while parts := list(itertools.islice(stream, _MAX_PARTS_IN_FLIGHT)):
            for part, ids in zip(
                parts, tokenizer.encode([part["text"] for part in parts])
            ):
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": ids})

    sanitized_docs = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    _write_store(sanitized_docs, tokenize, path, end_id, file_tokens)


def write_ids(
    encoded_docs: DataFrame,
    path: str,
    end_id: int | None = None,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write each row's `doc_id` and `ids` to a new store, in ascending `doc_id` order.

    If set, `end_id` is appended to every document, including empty ones. Null token ids are
    skipped. Rows with a null `doc_id` sort first, and rows with the same `doc_id` are all written,
    ordered by content. Each file holds about `file_tokens` tokens; documents never span files.
    """
    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    rows = encoded_docs.select(col("doc_id").cast("long"), ids.alias("ids"))
    _write_store(rows, iter, path, end_id, file_tokens)


def read_documents(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read `doc_id`, `start` (corpus token offset), `n_tokens` and `ids` for each document.

    If `raw` is set, `ids` holds little-endian uint32 bytes, the layout training code memory-maps.
    """

    def read_files(batches: Batches) -> Batches:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with TokenFile(entry["uri"]) as file:
                yield from _iter_document_batches(file, entry["start"], raw)

    manifest = _read_manifest(spark, path)
    n_partitions = shuffle_partitions(manifest)
    partitioned = manifest.repartitionById(
        n_partitions, pmod("number", lit(n_partitions)).cast("int")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if raw else 'array<int>'}"
    return partitioned.select("uri", "start").mapInArrow(read_files, schema)


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token` at each distinct corpus `position` without decoding other tokens.

    Null and out-of-range positions are dropped.
    """

    def lookup_tokens(batches: Batches) -> Batches:
        for batch in batches:
            tokens = []
            for uri, rows in itertools.groupby(
                batch.to_pylist(), lambda row: row["uri"]
            ):
                with TokenFile(uri) as file:
                    tokens += [
                        file.tokens[row["position"] - row["start"]] for row in rows
                    ]
            yield batch.select(["position"]).append_column(
                "token", pa.array(tokens, pa.int64())
            )

    def to_page_id(position):
        return shiftright(position, 20)

    start = col("start")
    last = col("start") + col("n_tokens") - 1
    file_pages = _read_manifest(positions.sparkSession, path).withColumn(
        "page", explode(F.sequence(to_page_id(start), to_page_id(last)))
    )
    distinct_positions = positions.select(col("position").cast("long")).distinct()
    return (
        distinct_positions.withColumn("page", to_page_id("position"))
        .join(file_pages, "page")
        .filter(col("position").between(start, last))
        .select("uri", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(lookup_tokens, "position long, token long")
    )


class TokenFile:
    """Token file reader. `tokens[i]` and `tokens.slice(i, j)` read only the requested tokens."""

    def __init__(self, uri: str):
        fs, file_path = resolve_filesystem(uri)
        self._file = fs.open_input_file(file_path)
        if self._file.read_at(8, 0) != _MAGIC:
            self._file.close()
            raise ValueError(f"{uri} is not a token file")
        self._count = int.from_bytes(self._file.read_at(8, 8), "little")
        self.tokens = DirectlyAddressableCodes(
            self._file.read_at, 16 + 17 * self._count + -self._count % 8
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the token offsets of the document boundaries."""
        table = self._file.read_at(17 * self._count, 16)
        doc_ids, ends = np.frombuffer(table, "<i8", 2 * self._count).reshape(2, -1)
        has_id = np.frombuffer(table, bool, offset=16 * self._count)
        return pa.array(doc_ids, mask=~has_id), np.append(0, ends)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()


@scope()
def _write_store(
    rows: DataFrame,
    to_ids: Callable[[Batches], Batches],
    path: str,
    end_id: int | None,
    file_tokens: int,
) -> None:
    """Write the data files, then commit the manifest.

    Rows are sorted before tokenising so that range-partition sampling does not run the tokenizer.
    """
    store_dir = filesystem.qualify_path(rows.sparkSession, path)
    if filesystem.exists(rows.sparkSession, f"{store_dir}/manifest"):
        raise FileExistsError(f"{path} already holds a token store")

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for sequence, block in enumerate(
            rebatch_by_size(to_ids(batches), file_tokens, "ids")
        ):
            file_name = f"{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex[:12]}.dac"
            n_tokens = _write_file(f"{store_dir}/data/{file_name}", block, end_id)
            entry = {"partition": partition_id, "sequence": sequence, "file": file_name}
            yield pa.RecordBatch.from_pylist(
                [entry | {"n_docs": len(block), "n_tokens": n_tokens}]
            )

    partitioned = rows.repartitionByRange(shuffle_partitions(rows), "doc_id")
    schema = "partition long, sequence long, file string, n_docs long, n_tokens long"
    file_entries = map_batches(
        partitioned.sortWithinPartitions(*rows.columns), write_partition, schema
    )
    sums = {"number": lit(1), "start": col("n_tokens")}
    manifest = with_prefix_sums(
        materialize(file_entries), ["partition", "sequence"], sums
    )
    manifest.drop("partition", "sequence").hint("rebalance").write.parquet(
        f"{store_dir}/manifest"
    )


def _write_file(uri: str, block: pa.RecordBatch, end_id: int | None) -> int:
    tokens = block["ids"].flatten().to_numpy()
    ends = lengths_to_offsets(block["ids"].value_lengths().to_numpy())[1:]
    if end_id is not None:
        tokens = np.insert(tokens, ends, end_id)
        ends = ends + np.arange(1, len(ends) + 1)
    has_id = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)

    fs, file_path = resolve_filesystem(uri)
    fs.create_dir(file_path.rpartition("/")[0])
    with fs.open_output_stream(file_path, compression=None) as file:
        file.write(_MAGIC + len(block).to_bytes(8, "little"))
        file.write(block["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes())
        file.write(ends.astype("<i8").tobytes())
        file.write(np.pad(has_id, (0, -len(has_id) % 8)).tobytes())
        file.write(encode(tokens.view(np.uint32)))
    return len(tokens)


def _iter_document_batches(file: TokenFile, start: int, raw: bool) -> Batches:
    doc_ids, offsets = file.documents()
    batch_starts = offsets.searchsorted(np.arange(0, offsets[-1], _READ_TOKENS))
    for first, last in itertools.pairwise(
        sorted({0, *batch_starts.tolist(), len(doc_ids)})
    ):
        doc_offsets = offsets[first : last + 1]
        tokens = file.tokens.slice(int(doc_offsets[0]), int(doc_offsets[-1])).view(
            np.int32
        )
        local_offsets = doc_offsets - doc_offsets[0]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:last],
                "start": start + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": (
                    binary_array(tokens, 4 * local_offsets)
                    if raw
                    else list_array(tokens, local_offsets)
                ),
            }
        )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    store_dir = filesystem.qualify_path(spark, path)
    uri = concat(lit(f"{store_dir}/data/"), "file")
    return spark.read.parquet(f"{store_dir}/manifest").withColumn("uri", uri)
