"""Phrases whose words stand together more often than their parts explain.

Texts are parsed into chunks that start wherever a word triggers it, so equal
passages fall into equal chunks whatever surrounds them.  A chunk also holds the
first words of the next one, as many as a phrase may reach over, and only owns the
phrases that start before these.  Phrases are therefore counted inside each
distinct chunk once, weighted by how often it occurs, and none is counted twice.

Longer phrases are only counted where all shorter ones inside are frequent.  A
filter of bounded size, built from the frequent ones, leaves most others out
before the shuffle; it lets some through but never drops a frequent phrase, and
the exact counts decide.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.encoding import gathered
from orderlens.llm.words import hashed_words, mix, row_slices, text_buffers
from orderlens.plans import store

MIN_COUNT = 10
LONGEST = 3
TOP = 2000
CONTAINED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
TRIGGER_ONE_IN = 16
FILTER_BITS = 28  # the largest filter has 32 MB
_COUNTED_BYTES = 1 << 25  # chunk text whose phrases are added up before they leave a task
_LISTS = 64  # parts in which each language's best phrases are found

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _chunks(text: np.ndarray, rows: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of consecutive texts: their bytes one after another, where each ends, its own words and its text."""
    text = _LOWER[text]
    gap = np.ones(len(text) + 2, bool)
    gap[1:-1] = _GAP[text]
    cut = np.zeros(len(text) + 1, bool)
    cut[rows] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | cut[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | cut[1:])) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return text[:0], none, none, none
    row = np.searchsorted(rows, starts, side="right") - 1
    breaks = np.concatenate([[0], np.cumsum(_BREAK[text])])
    piece = np.ones(len(starts), bool)
    piece[1:] = (breaks[starts[1:]] > breaks[ends[:-1]]) | (row[1:] > row[:-1])
    # A word triggers by its length and its outer bytes.
    content = (ends - starts).astype(np.uint64) << np.uint64(16) | text[starts].astype(np.uint64) << np.uint64(8) | text[ends - 1]
    first = np.flatnonzero(piece | (mix(content * _PAIR) % np.uint64(TRIGGER_ONE_IN) == 0))
    after = np.append(first[1:], len(starts))
    piece_ends = np.append(np.flatnonzero(piece)[1:], len(starts))
    last = np.minimum(after + overlap, piece_ends[np.cumsum(piece)[first] - 1]) - 1
    # All words with one space behind each, of which chunks are stretches.
    word_ends = np.cumsum(ends - starts + 1) - 1
    joined = np.full(word_ends[-1] + 1, 0x20, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[word_ends] = False
    joined[letters] = text[~gap[1:-1]]
    begins = (word_ends - (ends - starts))[first]
    lengths = word_ends[last] - begins
    return gathered(joined, begins, lengths), np.cumsum(lengths), after - first, row[first]


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """Distinct chunks of all texts: lang, words (joined by one space), own (words that start phrases) and their number."""

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for first, last in row_slices(offsets):
                rows = offsets[first : last + 1] - offsets[first]
                joined, ends, own, row = _chunks(data[offsets[first] : offsets[last]], rows, overlap)
                places = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
                words = pa.StringArray.from_buffers(len(ends), places, pa.py_buffer(joined))
                yield pa.record_batch([batch["lang"].take(pa.array(first + row)), words, pa.array(own)], names=["lang", "words", "own"])

    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    chunks = docs.select(lang, "text").mapInArrow(parsed, "lang string, words string, own long")
    return chunks.groupBy("lang", "words", "own").agg(F.count("*").alias("times"))


def _language_hashes(languages: pa.Array) -> np.ndarray:
    named = languages.dictionary_encode()
    hashes = np.array([zlib.crc32(name.encode()) for name in named.dictionary.to_pylist()], np.uint64)
    return mix(hashes * _PAIR)[named.indices.to_numpy()]


def _word_hashes(phrases: pa.Array) -> np.ndarray:
    return np.concatenate([words.hashes for words in hashed_words(phrases)] or [np.zeros(0, np.uint64)])


def _longer(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with one more word."""
    return mix(hashes * _PAIR + word)


def phrase_filter(phrases: DataFrame, words: int) -> Broadcast:
    """Bits that are set for every phrase of ``phrases`` (lang, phrase), all of ``words`` words, and for few others."""
    bits = min(FILTER_BITS, max(16, (16 * phrases.count()).bit_length()))

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_words = _word_hashes(batch["phrase"]).reshape(-1, words)
            hashes = _language_hashes(batch["lang"])
            for k in range(words):
                hashes = _longer(hashes, of_words[:, k])
            yield pa.record_batch([pa.array((hashes >> np.uint64(64 - bits)).astype(np.int64) + 1)], names=["place"])

    blocks = phrases.select("lang", "phrase").mapInArrow(places, "place long").groupBy(F.bitmap_bucket_number("place").alias("block"))
    held = np.zeros((max(1, (1 << bits) // 32768), 4096), np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():  # at most 2**FILTER_BITS bits
        held[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(held.reshape(-1))


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in the order in which they come, and the number of each key among them."""
    named = pa.array(keys).dictionary_encode()
    return named.dictionary.to_numpy(), named.indices.to_numpy()


def _count_phrases(chunks: pa.Table, filters: list[np.ndarray]) -> pa.RecordBatch:
    """Phrases of len(filters) + 1 words in the chunks, where the filters let all shorter ones inside pass.

    Nothing is sorted: words and phrases get numbers from hash tables and are added up by them.
    """
    data, offsets = text_buffers(chunks["words"])
    text = data[offsets[0] : offsets[-1]]
    rows = offsets - offsets[0]
    starts = np.append(True, text == 0x20)
    starts[rows] = True
    begins = np.flatnonzero(starts).astype(np.int32)  # of every word, and the end of the text
    first = np.searchsorted(begins, rows.astype(np.int32))  # word of every chunk, and the number of words
    sizes = np.diff(first)
    last = np.zeros(len(begins) - 1, bool)
    last[first[1:] - 1] = True
    lengths = np.diff(begins) - ~last
    places = np.zeros(len(begins), np.int32)
    np.cumsum(lengths, out=places[1:])
    letters = np.ones(len(text), bool)
    letters[begins[1:][~last] - 1] = False
    words = pa.StringArray.from_buffers(len(last), pa.py_buffer(places), pa.py_buffer(text[letters])).dictionary_encode()
    del starts, begins, lengths, places, letters

    languages = chunks["lang"].combine_chunks().dictionary_encode()
    language = np.repeat(languages.indices.to_numpy().astype(np.int64), sizes)
    owned = np.arange(len(last), dtype=np.int32) < np.repeat((first[:-1] + chunks["own"].to_numpy()).astype(np.int32), sizes)

    # A vocabulary entry is a word in one language; phrases are numbered in the same way, level by level.
    language <<= 32
    language |= words.indices.to_numpy()
    vocabulary, code = _numbered(language)
    del language
    spelled = words.dictionary.take(pa.array(vocabulary & 0xFFFFFFFF))
    in_language = languages.dictionary.take(pa.array(vocabulary >> 32))
    number, parts, known = code, [np.arange(len(vocabulary))], np.ones(len(code), bool)  # words of each phrase; places where one starts
    if filters:
        word_hash = _word_hashes(spelled)
        hashes = _longer(_language_hashes(in_language), word_hash)
    for bits in filters:
        known &= _passes(bits, hashes)[number]
        both = known & np.append(known[1:] & ~last[:-1], False)
        at = np.flatnonzero(both)
        # The phrase from here and the one from the next word overlap in all but their outer words.
        end = at + len(parts)
        keys, of = _numbered(number[at].astype(np.int64) << 32 | code[end])
        before, word = keys >> 32, keys & 0xFFFFFFFF
        parts = [part[before] for part in parts] + [word]
        hashes = _longer(hashes[before], word_hash[word])
        number, known = np.zeros(len(code), np.int32), both
        number[at] = of
    at = np.flatnonzero(known & owned)
    # Sums of whole numbers are exact in doubles up to 2**53.
    total = np.bincount(number[at], np.repeat(chunks["times"].to_numpy(), sizes)[at], len(parts[0])).astype(np.int64)
    counted = np.flatnonzero(total)
    spelled = [spelled.take(pa.array(part[counted])) for part in parts]
    phrase = pc.binary_join_element_wise(*spelled, " ") if len(parts) > 1 else spelled[0]
    return pa.record_batch([in_language.take(pa.array(parts[0][counted])), phrase, pa.array(total[counted])], names=["lang", "phrase", "f"])


def count_phrases(dictionary: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """Occurrences of the phrases of len(filters) + 1 words in a chunk dictionary: lang, phrase, f."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, bits = [], 0, [f.value for f in filters]
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= _COUNTED_BYTES:
                yield _count_phrases(pa.Table.from_batches(held), bits)
                held, size = [], 0
        if size:
            yield _count_phrases(pa.Table.from_batches(held), bits)
        held = None
        pa.default_memory_pool().release_unused()  # the worker process lives on after the task

    return dictionary.mapInArrow(counted, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _spans(longest: int, shortest: int):
    """All runs of words inside a phrase that are shorter than it, at least ``shortest`` words."""
    words = F.split("phrase", " ")
    runs = [(F.size(words) > n) & (F.size(words) >= at + n) for n in range(shortest, longest) for at in range(longest - n + 1)]
    spans = [F.array_join(F.slice(words, at + 1, n), " ") for n in range(shortest, longest) for at in range(longest - n + 1)]
    return F.array_compact(F.array(*[F.when(inside, span) for inside, span in zip(runs, spans)]))


def score_phrases(frequent: DataFrame, longest: int = LONGEST, contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Score frequent phrases (lang, phrase, f, words of them in all lengths from 1) by their weakest cut.

    A phrase seen ``a`` times, cut into parts seen ``l`` and ``r`` times, scores
    floor(SCORE_SCALE * a * a / (l * r)); the lowest-scoring cut counts, the first
    of equal ones.  Phrases that occur inside a longer one at least
    ``contained_percent`` of the time are left out.
    """
    long = frequent.where("words > 1").withColumnRenamed("f", "a")
    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"), F.array_join(F.slice(words, k + 1, F.col("words") - k), " ").alias("right")))
    parts = frequent.select("lang", "phrase", "f")
    cut = long.select("lang", "phrase", "a", F.inline(cuts))
    cut = cut.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = {name: f"cast({name} as decimal(19, 0))" for name in "alr"}  # products pass 64 bits
    score = F.expr(f"({SCORE_SCALE} * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    inside = long.select("lang", F.explode(_spans(longest, 2)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {contained_percent} * a")
    return kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, contained_percent: int = CONTAINED_PERCENT
) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of each language of ``docs`` (lang, text).

    A-Z count as a-z.  The marks ``.,;:!?`` and line breaks end a piece of text,
    spaces and tabs separate words, and phrases stay within a piece.  Returns
    lang, rank, phrase, a, l, r (see :func:`score_phrases`), n (all words of the
    language) and score, ordered by score, then a, then phrase.  Texts without a
    language belong to ``und``; null and empty texts have no words, and repeated
    rows count each time.
    """
    scratch = store.Scratch("phrases")
    dictionary = scratch.staged(chunk_dictionary(docs, longest - 1))
    counts, filters, frequent = None, [], []
    for words in range(1, longest + 1):
        level = count_phrases(dictionary, filters)
        if words == 1:
            counts = level = scratch.staged(level)
            often = level.where(F.col("f") >= min_count)
        else:
            often = scratch.staged(level.where(F.col("f") >= min_count))
        frequent.append(often.select("lang", "phrase", "f", F.lit(words).alias("words")))
        if words < longest:
            filters.append(phrase_filter(often, words))
    known = frequent[0]
    for level in frequent[1:]:
        known = known.unionByName(level)
    scored = score_phrases(known, longest, contained_percent)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language's phrases keeps its own best, so the final order is taken over few rows.
    dealt = scored.withColumn("_list", F.pmod(F.xxhash64("phrase"), F.lit(_LISTS)))
    best = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_list").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    sizes = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    result = best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    result = store.staged(result, "phrases")
    scratch.drop_all()
    for bits in filters:
        bits.unpersist()
    return result
