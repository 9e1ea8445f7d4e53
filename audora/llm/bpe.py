"""BPE encoding and decoding of whole texts, long ones in pieces that join exactly.

No token crosses a word's end, so each distinct word is encoded once. A long text is
cut into pieces that are encoded in parallel. Where a cut falls inside text without
white space, the encodings of both sides are joined in a tree: a window around the
join is encoded again, and grown until it agrees with both sides on a token; what
lies beyond these tokens can't change any more.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from audora.llm.common import bound_batches

ENCODED = "ids array<int>, text string"

#: Characters of a text that is encoded in one piece, and of the pieces of a longer one.
PIECE = 65_536

#: Bytes of words that each task keeps with their tokens, about.
KEPT_BYTES = 16 * 1024 * 1024

#: ``(start, end, id)`` of tokens in order.
Spans = list[tuple[int, int, int]]

#: Below this code point all are letters, digits and signs of Latin scripts, with settled properties.
LATIN_END = 0x0250

# Control characters that some patterns take for white space go the safe way, too,
# and so do capitals whose lower case lies beyond, such as the dotted I.
_LATIN = "".join(c for c in map(chr, range(LATIN_END)) if c not in "\x1c\x1d\x1e\x1f" and ord(max(c.lower())) < LATIN_END)
_BEYOND_LATIN = re.compile(f"[^{re.escape(_LATIN)}]").search

_SPACES = " \t\n\r\x0b\x0c"


class _Tokens(dict):
    """Tokens of each word as the bytes of 32-bit numbers, found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.find(word)
        return ids


class Codec:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``, and decodes the result.

    The tokenizer composes characters, lower-cases them, parts words by a pattern,
    drops white space and spells words in bytes, and merges inside words only.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The part's own state; the whole definition would take much memory to parse again.
        split, spelling = json.loads(self.tokenizer.pre_tokenizer.__getstate__())["pretokenizers"]
        pattern = split["pattern"]["Regex"]
        for kind in "LN":
            pattern = pattern.replace(rf"\p{{{kind}}}", "".join(c for c in map(chr, range(LATIN_END)) if unicodedata.category(c)[0] == kind))
        self._words = re.compile(pattern).findall
        spell = ByteLevel(add_prefix_space=spelling["add_prefix_space"], use_regex=spelling["use_regex"]).pre_tokenize_str
        self._spelling = {c: spell(chr(c))[0][0] for c in range(0x80, LATIN_END)}
        self._texts: dict[str, str] = {}
        self._ids = _Tokens(self._learn)
        self._held = 0
        self._model = self.tokenizer.model

    def _learn(self, word: str) -> bytes:
        tokens = self._model.tokenize(word if word.isascii() else word.translate(self._spelling))
        text = " ".join([t.value for t in tokens])
        self._texts[word] = word if text == word else text
        self._held += 300 + 4 * len(word) + 4 * len(tokens)
        return array("i", [t.id for t in tokens]).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a token sequence, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokenizer.id_to_token, ids))
        return self.tokenizer.decode(list(ids), skip_special_tokens=False)

    def encode(self, text: str | None) -> tuple[np.ndarray, str]:
        """Tokens of a whole text, and the text they decode to; none and '' for a null text.

        Texts in Latin letters are parted here and each distinct word is encoded
        once; the tokenizer itself takes all others, and those with special tokens.
        """
        text = text or ""
        if _BEYOND_LATIN(text) or not unicodedata.is_normalized("NFC", text) or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, np.int32), self.decode(ids)
        if self._held > KEPT_BYTES:
            self._ids.clear()
            self._texts.clear()
            self._held = 0
        words = self._words(text.lower())
        ids = np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.int32)
        return ids, " ".join(map(self._texts.__getitem__, words)) if self.tokenizer.decoder is None else self.decode(ids.tolist())

    def spans(self, text: str, first: int = 0) -> Spans:
        """``(start, end, id)`` of each token, in characters of a text that starts at ``first``."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        return [(first + a, first + b, i) for (a, b), i in zip(encoded.offsets, encoded.ids, strict=True)]

    def cuts(self, text: str, size: int) -> list[tuple[int, int, bool]]:
        """``(start, end, unsplit)`` of pieces of about ``size`` characters, each half of a longer one.

        A piece ends before white space if its second half has any. ``unsplit`` tells
        that a piece goes on in the middle of the text before it.
        """
        found, start, unsplit = [], 0, False
        while len(text) - start > size:
            space = max(text.rfind(s, start + size // 2, start + size) for s in _SPACES)
            cut = space if space > start else self._inside(text, start + size)
            found.append((start, cut, unsplit))
            start, unsplit = cut, space <= start
        return [*found, (start, len(text), unsplit)]

    def _inside(self, text: str, cut: int) -> int:
        """The last place up to ``cut`` where no special token and no composed character is split."""
        for at in range(cut, cut - 256, -1):
            near, after = text[at - 8 : at], text[at : at + 8]
            composed = unicodedata.normalize("NFC", near + after) != unicodedata.normalize("NFC", near) + unicodedata.normalize("NFC", after)
            if not composed and not any(s in text[at - len(s) + 1 : at + len(s) - 1] for s in self.special):
                return at
        return cut

    def join(self, text: str, left: Spans, right: Spans, low: int, cut: int, high: int) -> Spans:
        """Tokens of ``text[low:high]`` from those of its parts before and after ``cut``."""
        reach = 32
        while True:
            a, b = max(low, cut - reach), min(high, cut + reach)
            window = self.spans(text[a:b], a)
            place = {token: i for i, token in enumerate(window)}
            # A token at the window's own edge may be cut off, unless the text ends there too.
            before = next((i for i in range(len(left) - 1, -1, -1) if left[i][0] < a or (left[i] in place and (left[i][0] > a or a == low))), -1)
            after = next((i for i in range(len(right)) if right[i][1] > b or (right[i] in place and (right[i][1] < b or b == high))), len(right))
            agreed_left = before >= 0 and left[before] in place
            agreed_right = after < len(right) and right[after] in place
            if (agreed_left or a == low) and (agreed_right or b == high):
                first = place[left[before]] if agreed_left else 0
                last = place[right[after]] if agreed_right else len(window)
                return [*(left[:before] if agreed_left else []), *window[first:last], *(right[after:] if agreed_right else [])]
            reach *= 2


def encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text", out: str = "encoded", piece: int = PIECE) -> DataFrame:
    """``docs`` with struct column ``out(ids, text)``: the tokens of each whole text, and what they decode to.

    ``tokenizer`` is a tokenizer's JSON file, ``word_bpe_49k.json`` in
    ``TOKENIZER_DIR`` by default, read by the driver only. Null, empty and blank
    texts have no tokens and decode to ''. Texts of over ``piece`` characters are
    encoded in pieces by many tasks; equal ones once. A column named ``out`` is
    replaced; all others are kept.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf(ENCODED)
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(definition.value)
        for texts in batches:
            yield pd.DataFrame([codec.encode(t) for t in texts], columns=["ids", "text"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(definition.value)
        for batch in batches:
            for key, t in zip(batch["key"], batch["text"], strict=True):
                found = codec.cuts(t, piece)
                follows = [unsplit for _, _, unsplit in found[1:]] + [False]
                rows = [(key, a, t[a:b], before, before or after) for (a, b, before), after in zip(found, follows, strict=True)]
                yield pd.DataFrame(rows, columns=["key", "first", "part", "unsplit", "placed"])

    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>")
    def tokens(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        codec = Codec(definition.value)
        for parts, placed in batches:
            # Only pieces to be joined inside text need their tokens' places.
            rows = [tuple(zip(*[(i, a, b) for a, b, i in codec.spans(t)], strict=True)) or ([], [], []) if p else (codec.encode(t)[0], None, None) for t, p in zip(parts, placed, strict=True)]
            yield pd.DataFrame(rows, columns=["ids", "starts", "ends"])

    def joined(pieces: pd.DataFrame) -> pd.DataFrame:
        codec, ids, run = Codec(definition.value), [], []
        for row in pieces.sort_values("first").itertuples():
            if run and not row.unsplit:
                ids += _tree(codec, run)
                run = []
            if row.placed:
                run.append((row.part, list(zip(row.starts.tolist(), row.ends.tolist(), row.ids.tolist(), strict=True))))
            else:
                ids += row.ids.tolist()
        ids += _tree(codec, run) if run else []
        return pd.DataFrame({"key": [pieces["key"].iloc[0]], "ids": [ids], "decoded": [codec.decode(ids)]})

    out_of_place = docs.drop(out)
    is_long = F.coalesce(F.length(text) > piece, F.lit(False))
    short = out_of_place.where(~is_long).withColumn(out, whole(F.col(text)))
    key = F.sha2(F.col(text), 256)
    texts = out_of_place.where(is_long).select(key.alias("key"), F.col(text).alias("text"))
    pieces = texts.groupBy("key").agg(F.first("text").alias("text")).mapInPandas(cut, "key string, first long, part string, unsplit boolean, placed boolean")
    encoded = pieces.repartition("key", "first").withColumn("tokens", tokens("part", "placed")).select("key", "first", "part", "unsplit", "placed", "tokens.*")
    encoded = encoded.groupBy("key").applyInPandas(joined, "key string, ids array<int>, decoded string")
    encoded = encoded.select(F.col("key").alias("__text_key"), F.struct("ids", F.col("decoded").alias("text")).alias(out))
    long = out_of_place.where(is_long).withColumn("__text_key", key).join(encoded, "__text_key").drop("__text_key")
    return short.unionByName(long)


def _tree(codec: Codec, run: list[tuple[str, Spans]]) -> list[int]:
    """Tokens of consecutive pieces without white space at their joins, joined two by two."""
    text, level, first = "".join(part for part, _ in run), [], 0
    for part, spans in run:
        level.append((first, first + len(part), [(first + a, first + b, i) for a, b, i in spans]))
        first += len(part)
    while len(level) > 1:
        pairs = [(low, high, codec.join(text, a, b, low, cut, high)) for (low, cut, a), (_, high, b) in zip(level[::2], level[1::2], strict=False)]
        level = pairs + level[len(pairs) * 2 :]
    return [i for _, _, i in level[0][2]]
