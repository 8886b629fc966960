"""Collocations: phrases whose words stand together far more often than apart, mined length by length.

The corpus becomes a relation of word occurrences, sorted by place and kept in
blocks.  For each length the occurrences of frequent phrases are merge-joined
with those of the next word, counted by phrase, and cut down to the frequent
ones before they are extended further.  Single occurrences stay in their block.
What is shuffled are packed counts: each block sends its phrases' keys to
buckets, which add up all blocks' counts and answer which phrases are frequent.
One block of those that hold a frequent phrase is asked to spell it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from lintab.llm.hashing import word_hashes
from lintab.llm.tables import saved

#: Bytes of text whose occurrences form one block.
BLOCK_BYTES = 4 << 20
#: Keys of phrases, each counted once for every block that holds it, that one bucket adds up.
BUCKET_KEYS = 1_000_000
#: Parts in which a language's phrases are ranked before the last ranking.
RANKED_PARTS = 64

#: Pieces end at these characters; tabs separate words as blanks do.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TRANSLATED = bytes.maketrans(_PIECE_ENDS + b"\t", b"." * len(_PIECE_ENDS) + b" ")

_ARRAYS = {"at": np.int32, "groups": np.int32, "phrases": np.int32, "counts": np.int32, "places": np.int32, "items": np.int32}
_BLOCK = "lang string, block long, n long, n_phrases long, " + "".join(f"{name} binary, " for name in _ARRAYS) + "words array<string>, spelled array<string>, f array<long>"
_ASKED = "bucket long, block long, keys binary, counts binary"
_ANSWER = "bucket long, block long, kept binary, spell binary, f binary"

_NONE, _NO_TEXTS = np.zeros(0, np.int32), pa.array([], pa.string())


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


@dataclass
class Block:
    """The occurrences of phrases of one length in some texts of one language.

    ``phrases`` has a row for each word of a phrase and a column for each
    phrase.  Phrase ``groups[i]`` starts at place ``at[i]``; phrase ``g`` occurs
    ``counts[g]`` times.  ``places, items`` are the occurrences of frequent single
    words, by which phrases are extended.  ``spelled, f`` are frequent phrases of
    the length before, with their count in the whole corpus.
    """

    lang: str
    block: int
    at: np.ndarray
    groups: np.ndarray
    phrases: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    items: np.ndarray
    words: pa.Array
    spelled: pa.Array
    f: np.ndarray

    @classmethod
    def read(cls, row: dict[str, pa.Scalar]) -> "Block":
        arrays = {name: _unpacked(row[name].as_py(), kind) for name, kind in _ARRAYS.items()}
        for name in ("at", "places"):
            arrays[name] = np.cumsum(arrays[name], dtype=np.int32)
        columns = row["n_phrases"].as_py()
        arrays["phrases"] = arrays["phrases"].reshape(-1, columns) if columns else arrays["phrases"][None]
        return cls(row["lang"].as_py(), row["block"].as_py(), **arrays, words=row["words"].values, spelled=_NO_TEXTS, f=_NONE)

    def written(self) -> pa.RecordBatch:
        """One row.  Places are kept as steps, which compress well."""
        arrays = {name: getattr(self, name).astype(kind, copy=False) for name, kind in _ARRAYS.items()}
        for name in ("at", "places"):
            arrays[name] = np.diff(arrays[name], prepend=np.int32(0))
        plain = {"lang": self.lang, "block": self.block, "n": len(self.at), "n_phrases": self.phrases.shape[-1]}
        columns = {name: pa.array([value]) for name, value in (plain | {name: _packed(value) for name, value in arrays.items()}).items()}
        for name, values in {"words": self.words, "spelled": self.spelled, "f": pa.array(self.f, pa.int64())}.items():
            columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.record_batch(list(columns.values()), names=list(columns))

    def spell(self, chosen: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(*[self.words.take(pa.array(word)) for word in self.phrases[:, chosen]], " ")

    def keys(self) -> np.ndarray:
        """Two 64-bit hashes for each phrase, equal in all blocks of a language."""
        keys = np.full((2, self.phrases.shape[-1]), xxhash.xxh64_intdigest(self.lang.encode()), np.uint64)
        words = word_hashes(" ".join(self.words.to_pylist()).encode())
        for word in self.phrases:
            keys = keys * np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64) + words[word] * np.array([[0x94D049BB133111EB], [0xD6E8FEB86659FD93]], np.uint64)
            keys ^= keys >> np.uint64(32)
            keys *= np.uint64(0xFF51AFD7ED558CCD)
            keys ^= keys >> np.uint64(29)
        return keys


def _occurrences(lang: str, block: int, texts: list[bytes]) -> Block:
    """All words of ``texts`` with their places.  A place stays free between pieces, so no phrase crosses their ends."""
    text = b"".join([b"." + text.lower().translate(_TRANSLATED) for text in texts])
    tokens = pa.array(text.replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    found = tokens.indices.to_numpy()
    places = np.flatnonzero(found)
    items = found[places] - 1
    words = tokens.dictionary[1:].cast(pa.string(), safe=False)
    return Block(lang, block, places, items, np.arange(len(words))[None], np.bincount(items, minlength=len(words)), _NONE, _NONE, words, _NO_TEXTS, _NONE)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block for every ``BLOCK_BYTES`` of a language; with many languages, smaller ones bound what a task holds."""
    texts: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    block = TaskContext.get().partitionId() << 32

    def flush(langs: list[str]) -> Iterator[pa.RecordBatch]:
        nonlocal block
        for lang in langs:
            yield _occurrences(lang, block, texts.pop(lang)).written()
            sizes.pop(lang)
            block += 1

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, text = lang.as_py(), text.as_py()
            texts.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= BLOCK_BYTES:
                yield from flush([lang])
            elif len(sizes) > 4 and sizes.total() >= 4 * BLOCK_BYTES:
                yield from flush(list(sizes))
    yield from flush(list(sizes))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i] for name in batch.schema.names}


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of a block's phrases by bucket and key, and their buckets in that order."""
    bucket = (keys[1] % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((keys[0], bucket))
    return order, bucket[order]


def _ask(blocks: DataFrame, buckets: int) -> DataFrame:
    """The keys and counts of each block's phrases, packed by bucket.  Keys go as differences, byte by byte, which saves what their order tells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(Block.read, _rows(batches)):
            keys = block.keys()
            order, bucket = _dealt(keys, buckets)
            ends = np.flatnonzero(np.diff(bucket, append=-1)) + 1
            parts = list(zip([0, *ends[:-1]], ends))
            sent = [(_packed(np.diff(keys[0, order[a:b]], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T), _packed(block.counts[order[a:b]])) for a, b in parts]
            yield pa.record_batch(
                [pa.array(bucket[ends - 1]), pa.array([block.block] * len(parts), pa.int64()), pa.array([k for k, _ in sent], pa.binary()), pa.array([c for _, c in sent], pa.binary())],
                names=["bucket", "block", "keys", "counts"],
            )

    return blocks.mapInArrow(run, _ASKED)


def _answer(asked: DataFrame, min_count: int) -> DataFrame:
    """For each block and bucket: a bit for each phrase, set for frequent ones, and those that this block has to spell, with their counts."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sent = [np.cumsum(np.ascontiguousarray(_unpacked(part, np.uint8).reshape(8, -1).T).view(np.uint64), dtype=np.uint64) for part in table["keys"].to_pylist()]
        sizes, keys = list(map(len, sent)), np.concatenate(sent)
        counts = np.concatenate([_unpacked(part, np.int32) for part in table["counts"].to_pylist()])
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.zeros(len(first), np.int64)
        np.add.at(sums, group, counts)
        frequent = sums >= min_count
        f = np.zeros(len(keys), np.int64)
        f[first[frequent]] = sums[frequent]
        ends = np.cumsum(sizes)[:-1]
        kept = [np.packbits(part).tobytes() for part in np.split(frequent[group], ends)]
        spell = [np.flatnonzero(part) for part in np.split(f, ends)]
        told = [part[chosen].tobytes() for part, chosen in zip(np.split(f, ends), spell)]
        return pa.table({
            "bucket": table["bucket"], "block": table["block"], "kept": pa.array(kept, pa.binary()),
            "spell": pa.array([chosen.astype(np.int32).tobytes() for chosen in spell], pa.binary()), "f": pa.array(told, pa.binary()),
        })

    return asked.groupBy("bucket").applyInArrow(run, _ANSWER)


def _longer(block: Block, answers: list[dict], buckets: int, size: int, max_words: int) -> Block:
    """The block's phrases of one word more than ``size``, and the spelled ones of ``size`` words."""
    order, bucket = _dealt(block.keys(), buckets)
    starts = np.searchsorted(bucket, [answer["bucket"] for answer in answers])
    ends = np.searchsorted(bucket, [answer["bucket"] for answer in answers], side="right")
    bits = [np.unpackbits(np.frombuffer(answer["kept"], np.uint8), count=b - a) for answer, a, b in zip(answers, starts, ends)]
    spelled = block.spell(order[np.concatenate([_NONE, *[np.frombuffer(answer["spell"], np.int32) + a for answer, a in zip(answers, starts)]])])
    f = np.frombuffer(b"".join([answer["f"] for answer in answers]), np.int64)
    if size == max_words:
        return Block(block.lang, block.block, _NONE, _NONE, _NONE[None], _NONE, _NONE, _NONE, _NO_TEXTS, spelled, f)

    kept = np.sort(order[np.concatenate([_NONE, *bits]).astype(bool)])
    number = np.full(len(order), -1, np.int32)
    number[kept] = np.arange(len(kept))
    stay = number[block.groups] >= 0
    at, groups, phrases = block.at[stay], number[block.groups[stay]], block.phrases[:, kept]
    places, items, words = block.places, block.items, block.words
    if size == 1:
        places, items, words, phrases = at, groups, block.words.take(pa.array(kept)), np.arange(len(kept))[None]

    # A longer phrase is frequent only if a frequent one starts at its first word and at its second.
    goes_on = np.isin(at + 1, at, assume_unique=True)
    at, groups = at[goes_on], groups[goes_on]
    last_word = items[np.searchsorted(places, at + size)]
    pairs, group, counts = np.unique(groups.astype(np.int64) * max(1, len(words)) + last_word, return_inverse=True, return_counts=True)
    phrases = np.concatenate([phrases[:, pairs // max(1, len(words))], (pairs % max(1, len(words)))[None]])
    if size + 1 == max_words:
        at = group = places = items = _NONE
    return Block(block.lang, block.block, at, group, phrases, counts, places, items, words, spelled, f)


def _extend(blocks: DataFrame, min_count: int, size: int, max_words: int) -> DataFrame:
    keys = blocks.agg(F.sum("n_phrases")).first()[0] or 0
    buckets = 1 + int(keys) // BUCKET_KEYS
    answers = _answer(_ask(blocks, buckets), min_count).groupBy("block").agg(F.collect_list(F.struct("bucket", "kept", "spell", "f")).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            answered = sorted(row["answers"].as_py(), key=lambda answer: answer["bucket"])
            yield _longer(Block.read(row), answered, buckets, size, max_words).written()

    uncounted = blocks.withColumn("counts", F.lit(_packed(_NONE)))
    return uncounted.join(answers, "block").mapInArrow(run, _BLOCK)


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` of all phrases of up to ``max_words`` words with ``min_count`` occurrences, and ``lang, n``, all words of each language.

    Phrases are told apart by a 64-bit hash within their bucket.  A bucket holds
    few enough of them to make a collision there less likely than one in a
    million, however large the corpus.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    slim = docs.where(F.col(text_col).isNotNull()).select(lang, F.col(text_col).cast("binary").alias("text"))
    blocks = saved(slim.mapInArrow(_read_blocks, _BLOCK), "occurrences")
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    found = []
    for size in range(1, max_words + 1):
        blocks = saved(_extend(blocks, min_count, size, max_words), "occurrences")
        spelled = blocks.select("lang", F.explode(F.arrays_zip("spelled", "f")).alias("of"))
        found.append(spelled.select("lang", F.col("of.spelled").alias("phrase"), F.lit(size).alias("size"), "of.f"))
    return saved(reduce(DataFrame.union, found), "frequent"), totals


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, covered_percent: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of all phrases of 2 to ``max_words`` words that occur ``min_count`` times in a language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its cheapest cut,
    ``n`` all words of the language.  ``score`` is ``a*a / (l*r)`` in whole
    millionths, the least over all cuts; of equal cuts the first counts.  A
    phrase is left out if a longer one that holds it has at least
    ``covered_percent`` of its occurrences.

    A-Z count as lower case.  Phrases don't cross punctuation or line ends.
    Null languages count as ``und``, null texts as empty.  Repeated rows count
    as often as they occur.  An empty table gives an empty result.  Other
    columns aren't read.
    """
    frequent, totals = frequent_phrases(docs, min_count, max_words, lang_col, text_col)
    candidates = frequent.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.col("words"), F.lit(1), F.col("cut")).alias("first"), _part(F.col("words"), F.col("cut") + 1, F.col("size")).alias("rest"))
    lefts = frequent.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rights = frequent.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    wide = {name: F.col(name).cast("decimal(38,0)") for name in "alr"}
    scored = cuts.join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"]).withColumns({f"_{name}": value for name, value in wide.items()})
    scored = scored.withColumn("score", F.expr("1000000 * _a * _a div (_l * _r)"))
    cheapest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")

    inner = candidates.where("size > 2").withColumn("inner_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1)))
    inner = inner.select("lang", _part(F.col("words"), F.col("start"), F.col("inner_size")).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = cheapest.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < covered_percent * F.col("a")))
    return alone.join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_of_each_language(found: DataFrame, most: int) -> DataFrame:
    """``found`` with ``rank``, down to ``most`` phrases a language: by score, then count, then phrase.

    Parts of a language are ranked first, so that no task sorts all its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for keys in (["lang", part], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return found
