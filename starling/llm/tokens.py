"""Token ids of whole texts by a ready-made tokenizer file."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm.batches import by_size

# Distinct words whose ids a Python worker keeps, about 200 bytes each, and bytes
# of text that it splits at once. Less of either takes less memory and more time.
REMEMBERED_WORDS = 1_000_000
TEXT_BYTES = 8 << 20
# Punctuation that the tokenizer splits from a letter or digit before it.
TRAILING = b".,!?*%$&#;:"


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read where the job is started and shipped
    with it, so executors need no copy. The folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordIds:
    """Encodes texts word by word, for tokenizers that ignore case and white
    space and split letters from punctuation.

    Such a tokenizer never joins characters across white space, so a text's
    ids are its words' ids one after the other. Each distinct word is encoded
    once and looked up afterwards.
    """

    def __init__(self, definition: bytes, remembered_words: int = REMEMBERED_WORDS):
        # Spark runs a task per core; threads of the tokenizer's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        self._letters, self._is_end = self._for_letters(json.loads(definition))
        self._words: dict[bytes, bytes] = {b"": b""}
        self._most = remembered_words

    def encode_batch(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text (null: no ids)."""
        split = [text.lower().split() if text else [] for text in texts]
        words = set().union(*split)
        new = words.difference(self._words)
        if len(self._words) + len(new) > self._most:
            self._words = {b"": b""} | {word: self._words[word] for word in words.difference(new)}
        self._learn(new)
        return [b"".join(map(self._words.__getitem__, text)) for text in split]

    @staticmethod
    def _for_letters(definition: dict) -> tuple[Tokenizer | None, np.ndarray]:
        """The tokenizer without its steps before the merges, which change nothing in
        a word of lower-case ASCII letters, and which ids end a word. There is none
        if the ids don't show where words end."""
        vocabulary, suffix = definition["model"]["vocab"], definition["model"].get("end_of_word_suffix")
        if not suffix or any(letter + suffix not in vocabulary for letter in ascii_lowercase):
            return None, np.zeros(0, bool)
        is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_end[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        merges_only = definition | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        return Tokenizer.from_str(json.dumps(merges_only)), is_end

    def _learn(self, words: set[bytes]) -> None:
        """Encode words; the part before trailing punctuation is often known."""
        tailed = [word for word in words if word[-1] in TRAILING]
        stems = [(word, word.rstrip(TRAILING)) for word in tailed]
        split = [(word, stem, word[len(stem):]) for word, stem in stems if stem[-1:].isalnum()]
        new = words.difference([word for word, _, _ in split])
        new.update([part for _, *parts in split for part in parts])
        new.difference_update(self._words)
        if self._letters:
            letters = [word for word in new if word.isalpha()]
            self._learn_letters(letters)
            new.difference_update(letters)
        others = list(new)
        encoded = self._tokenizer.encode_batch_fast([w.decode("utf-8") for w in others], add_special_tokens=False)
        self._words.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, encoded))
        self._words.update([(w, self._words[a] + self._words[b]) for w, a, b in split])

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode words of ASCII letters as one text, and cut its ids where words end."""
        encoded = self._letters.encode_batch_fast([b" ".join(words).decode("ascii")], add_special_tokens=False)
        ids = np.array(encoded[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self._is_end[ids]) + 1)).tolist() if words else []
        content = ids.tobytes()
        self._words.update((word, content[a:b]) for word, a, b in zip(words, [0, *ends], ends))


@lru_cache(maxsize=2)
def word_ids(definition: bytes, remembered_words: int) -> WordIds:
    """One encoder per Python worker, kept for its next tasks."""
    return WordIds(definition, remembered_words)


def token_pieces(docs: DataFrame, max_tokens: int, end_id: int, tokenizer: str, folder: str | None = None,
                 id_bytes: int = 4, remembered_words: int = REMEMBERED_WORDS, text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut every ``max_tokens`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before it) and ids
    (little-endian unsigned integers of ``id_bytes`` bytes). A null text has the
    end id alone. An id that does not fit is an error.
    """
    definition = read_tokenizer_file(tokenizer, folder)
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, 1, text_bytes):
                rows, piece, start, ids = [], [], [], []
                for row, encoded in enumerate(word_ids(definition, remembered_words).encode_batch(part.column(1).to_pylist())):
                    whole = np.append(np.frombuffer(encoded, "<u4"), np.uint32(end_id))
                    if int(whole.max()) >> 8 * id_bytes:
                        raise ValueError(f"an id does not fit {id_bytes} bytes")
                    whole = whole.astype(f"<u{id_bytes}")
                    for k, first in enumerate(range(0, len(whole), max_tokens)):
                        rows.append(row)
                        piece.append(k)
                        start.append(first)
                        ids.append(whole[first:first + max_tokens].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "ids"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {key}, piece int, start long, ids binary")
