"""SentencePiece encoding and decoding, with the lattice built by DataFrame operations.

The corpus is reduced to its distinct words. Their substrings, up to the maximum piece length, are joined to the piece
table. The matches are grouped by word to form the edges of its lattice, and Spark's ``aggregate`` runs the Viterbi
recursion over them. Documents are then reassembled from their words' token ids: the most frequent words are looked up
in a size-limited broadcast, and the rest through a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline_outer,
    isnull,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanlens.llm.piece_model import PieceModel, WordCutter
from loanlens.llm.staging import store
from loanlens.llm.texts import (
    Words,
    compress_text,
    decompress,
    hash_strings,
    iter_slices,
    sanitise_text,
)
from loanlens.llm.tokens import pack_ids
from loanlens.storage import scratch

BROADCAST_BYTES = 32 << 20
CHARACTERS_PER_TASK = 250_000
PACKED_SLICE_BYTES = 512 << 10

# Edges are pieces of two or more characters, sorted by (stop, start) after an empty sentinel edge at position 0.
# Single characters fill the gaps in a path, so an edge is scored by its ``gain`` over its individual characters.
# ``best[p]`` holds the gain of the best path to position p and the index of its last edge. Edge i extends the best path
# to its start if that improves the gain and no piece would have been merged across their boundary first. Any such piece
# lies between that path's last edge and edge i in the sort order.
_VITERBI = """
aggregate(
  sequence(0, size(edges) - 1),
  array(named_struct('gain', 0D, 'place', 0)),
  (best, i) -> CASE
    WHEN size(best) > stops[i] AND borders[i] IS NOT NULL THEN best
    WHEN borders[i] IS NULL AND {source}.gain + edges[i].gain <= {latest}.gain THEN best
    WHEN borders[i] IS NOT NULL AND starts[i] > 0 AND exists(
      sequence({source}.place + 1, i),
      j -> borders[j] = starts[i]
        AND edges[i].heads[stops[j] - starts[i] - 1] >= edges[j].rank
        AND if(
          stops[{source}.place] = starts[i],
          get(edges[{source}.place].tails, borders[j] - starts[j] - 1) > edges[j].rank,
          borders[j] - starts[j] = 1
        )
    ) THEN best
    ELSE concat(
      if(size(best) > stops[i], slice(best, 1, stops[i]), best),
      array_repeat({latest}, stops[i] - size(best)),
      array(named_struct('gain', {source}.gain + edges[i].gain, 'place', i))
    )
  END,
  best -> array_distinct(reverse(best.place))
)
""".format(
    source="coalesce(get(best, starts[i]), element_at(best, -1))",
    latest="element_at(best, -1)",
)

# Backtrack from the end of the word. Each step prepends the previous edge on the path and the single characters after it.
_BACKTRACK = """
aggregate(
  {chosen},
  named_struct('start', length(word), 'ids', cast(array() AS array<int>)),
  (path, i) -> if(stops[i] > path.start, path, named_struct(
    'start', starts[i],
    'ids', concat(
      if(i = 0, array(), array(edges[i].id)),
      if(stops[i] = path.start, array(), flatten(transform(sequence(stops[i] + 1, path.start), p -> {character_ids}))),
      path.ids
    )
  )),
  path -> path.ids
)
"""


def _build_lattice_edges(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per piece occurrence in a word. The row for the last character alone becomes the sentinel edge."""
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    starts_df = words_df.withColumn("size", length("word")).withColumn(
        "start", explode(expr("sequence(0, size - 1)"))
    )
    stops = expr(
        f"sequence(least(start + 2, size), least(start + {max_piece_length}, size))"
    )
    spans_df = starts_df.withColumn("stop", explode(stops))
    substrings_df = spans_df.withColumn(
        "piece", expr("substr(word, start + 1, stop - start)")
    )
    # Safe to broadcast: the vocabulary size is fixed by the model file.
    matches_df = substrings_df.join(
        broadcast(words_df.sparkSession.createDataFrame(model.pieces)), "piece", "left"
    )
    endpoints = (
        when(isnull("id"), 0).otherwise(col(name)).alias(name)
        for name in ("stop", "start")
    )
    merge_boundary = expr("start + joint AS border")
    gain = expr("coalesce(gain, 0D) AS gain")
    edge = struct(*endpoints, merge_boundary, gain, "id", "rank", "heads", "tails")
    return matches_df.filter("id IS NOT NULL OR stop = start + 1").select(
        *words_df.columns, edge.alias("edge")
    )


def _character_ids_sql(model: PieceModel) -> str:
    """Build the SQL expression for the id of a word's character at position ``p``, with byte fallback."""
    characters_hex = "".join(model.characters).encode().hex()
    ids = ", ".join(map(str, model.characters.values()))
    position = f"instr(string(x'{characters_hex}'), substr(word, p, 1))"
    hex_bytes = "regexp_extract_all(hex(substr(word, p, 1)), '..', 0)"
    byte_ids = f"transform({hex_bytes}, byte -> {model.decoder.first_byte_id} + int(conv(byte, 16, 10)))"
    return f"if({position} > 0, array(cast(split('{ids}', ', ') AS array<int>)[{position} - 1]), {byte_ids})"


def _encode_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each distinct ``word``. Repartitioning by word first avoids shuffling the edges."""
    total_characters = words_df.agg(F.sum(length("word"))).first()[0] or 0
    num_partitions = max(
        total_characters // CHARACTERS_PER_TASK + 1,
        words_df.sparkSession.sparkContext.defaultParallelism,
    )
    edges_df = _build_lattice_edges(words_df.repartition(num_partitions, "word"), model)
    lattices_df = edges_df.groupBy(*words_df.columns).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    # A generator evaluates these arrays once; as plain columns they would be recomputed at every use in ``aggregate``.
    edge_arrays = struct(
        *(
            col(f"edges.{name}").alias(f"{name}s")
            for name in ("start", "stop", "border")
        )
    )
    ids = expr(
        _BACKTRACK.format(chosen=_VITERBI, character_ids=_character_ids_sql(model))
    )
    return lattices_df.select("*", inline_outer(array(edge_arrays))).select(
        *words_df.columns, ids.alias("ids")
    )


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch], pretokenizer: WordCutter
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        is_compressed = "packed" in batch.column_names
        for row_slice in (
            iter_slices(batch["packed"], PACKED_SLICE_BYTES)
            if is_compressed
            else iter_slices(batch["text"])
        ):
            chunk = (
                batch[row_slice].append_column(
                    "text", decompress(batch["packed"][row_slice])
                )
                if is_compressed
                else batch[row_slice]
            )
            yield chunk, pretokenizer.words(chunk["text"].cast(pa.string()))


def _count_words(texts_df: DataFrame, pretokenizer: WordCutter) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, words in _pretokenize_batches(batches, pretokenizer):
            yield pa.record_batch(
                {"word": words.vocabulary, "uses": np.bincount(words.codes)}
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_batch_words, "word string, uses long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))


def _pack_id_lists(ids: pa.ListArray) -> pa.BinaryArray:
    return pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())


def _frequent_words_filter(
    lexicon_df: DataFrame, max_bytes: int
) -> tuple[Column, bool]:
    """Return a predicate for the most frequent words that together fit in ``max_bytes``, and whether all words fit."""
    frequency_bucket = floor(log2("uses") * 4) * 16 + pmod(xxhash64("word"), lit(16))
    bucket_sizes = (
        lexicon_df.groupBy(frequency_bucket)
        .agg(F.sum(octet_length("word") + 4 * F.size("ids") + 16))
        .collect()
    )
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        if (max_bytes := max_bytes - size) < 0:
            return frequency_bucket > bucket_id, False
    return lit(True), True


def _build_word_index(
    lexicon: pa.Table,
) -> tuple[np.ndarray, pa.StringArray, pa.BinaryArray]:
    """Build a lookup index of (hashes, words, packed ids), sorted by hash."""
    words = lexicon["word"].combine_chunks().cast(pa.string())
    hashes = np.concatenate(
        [hash_strings(words[row_slice]) for row_slice in iter_slices(words)]
    )
    order = np.argsort(hashes)
    return (
        hashes[order],
        words.take(order),
        _pack_id_lists(lexicon["ids"].combine_chunks()).take(order),
    )


def _lookup_word_ids(
    words: pa.StringArray, index: tuple[np.ndarray, pa.StringArray, pa.BinaryArray]
) -> pa.BinaryArray:
    """Return the packed ids of each word, or null for words missing from the index."""
    hashes, indexed_words, packed_ids = index
    query_hashes = hash_strings(words)
    positions = np.empty(len(words), np.int64)
    # Search in hash order for better CPU cache locality.
    order = np.argsort(query_hashes)
    positions[order] = np.searchsorted(hashes, query_hashes[order])
    positions = pa.array(positions, mask=positions == len(hashes))
    return packed_ids.take(
        pc.if_else(pc.equal(indexed_words.take(positions), words), positions, None)
    )


def encode_pieces(
    docs_df: DataFrame,
    model: PieceModel,
    key: str = "doc_id",
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, its SentencePiece ``ids``, and whether they ``round_trip`` to the original text.

    A null text is treated as empty and has no ids. All rows are preserved, including duplicates and rows with a null key.
    Other columns are ignored, and empty input gives empty output. Texts and individual words may be of any length.
    ``broadcast_bytes`` limits the size of the frequent-word broadcast and does not affect the result.
    """
    texts_df = docs_df.select(
        col(key).cast("long").alias("doc_id"), sanitise_text(text).alias("text")
    )
    # ``address`` is the join key for rare words. Hash collisions are harmless: rows just receive extra, unused words.
    keyed_df = texts_df.withColumn("address", xxhash64("doc_id", "text"))
    pretokenizer = model.cutter
    decoder = model.decoder

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _pretokenize_batches(batches, pretokenizer):
            is_rare = (
                _lookup_word_ids(words.vocabulary, word_index.value)
                .is_null()
                .to_numpy(zero_copy_only=False)[words.codes]
            )
            pairs = pa.table(
                {"owner": words.owners()[is_rare], "code": words.codes[is_rare]}
            )
            row_ids, codes = (
                pairs.group_by(["owner", "code"], use_threads=False)
                .aggregate([])
                .columns
            )
            rare_words = pa.table(
                {
                    "address": batch["address"].take(row_ids),
                    "word": words.vocabulary.take(codes),
                }
            )
            yield from rare_words.to_batches()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _pretokenize_batches(batches, pretokenizer):
            packed_ids = _lookup_word_ids(words.vocabulary, word_index.value)
            if packed_ids.null_count:
                rare_words, rare_ids = batch["rare"].flatten().flatten()
                packed_ids = pc.coalesce(
                    packed_ids,
                    _pack_id_lists(rare_ids).take(
                        pc.index_in(words.vocabulary, rare_words)
                    ),
                )
            ids = words.spell(packed_ids)
            round_trip = pc.equal(decoder.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    with scratch(docs_df.sparkSession) as persist_result:
        lexicon_df = store(
            _encode_words(store(_count_words(texts_df, pretokenizer), "words"), model),
            "lexicon",
        )
        is_frequent, all_words_fit = _frequent_words_filter(lexicon_df, broadcast_bytes)
        word_index = docs_df.sparkSession.sparkContext.broadcast(
            _build_word_index(
                lexicon_df.filter(is_frequent).select("word", "ids").toArrow()
            )
        )
        if not all_words_fit or not np.diff(word_index.value[0]).all():
            rare_words_df = keyed_df.select("address", "text").mapInArrow(
                find_rare_words, "address long, word string"
            )
            rare_ids_df = store(
                rare_words_df.distinct().join(lexicon_df.drop("uses"), "word"),
                "spelled",
            )
            grouped_df = rare_ids_df.groupBy("address").agg(
                collect_list(struct("word", "ids")).alias("rare")
            )
            rare_lookup_df = store(grouped_df, "rare", persist_result)
            texts_df = (
                keyed_df.withColumn("packed", compress_text("text"))
                .drop("text")
                .join(rare_lookup_df, "address", "left")
            )
    return texts_df.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_pieces(ids_col: str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text. A null array decodes to null.

    Decoding inverts encoding, except that a literal whitespace marker (U+2581) becomes a space. Control ids are skipped,
    null and out-of-vocabulary ids decode to the model's unknown token, and invalid bytes decode to U+FFFD.
    """
    decoder = model.decoder

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return arrow_udf(decode, "string")(ids_col)
