"""Secret scan: key patterns, and strings that a tokenizer finds improbable.

Text and code split into few, long tokens; random strings split into many
short ones. A string whose characters per token stay low is therefore likely
a credential, unless it is a digest or an identifier.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.tokens import read_tokenizer_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Hex digests of 128 to 512 bits, UUIDs, and plain numbers: random-looking but public.
KNOWN_IDENTIFIER = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_+/=-]+)")
KINDS = ("assign", "access", "hex", "random")
MAX_CHARS_PER_TOKEN = 2.2
# Long words without digits have 2 or more, random letters mostly less than this.
MAX_LETTERS_PER_TOKEN = 1.8
REPORT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strings that a key pattern marks, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    return sorted(found)


def random_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings with few characters per token that are neither
    digests nor identifiers. Strings of letters alone need even fewer. Those under 20
    characters aren't judged: a few tokens more or less would decide."""
    found = []
    for m in CANDIDATE.finditer(text):
        word = m.group()
        if word.isalpha():
            most = min(max_chars_per_token, MAX_LETTERS_PER_TOKEN)
        elif any(c.isdigit() for c in word) and any(c.isalpha() for c in word) and not KNOWN_IDENTIFIER.fullmatch(word):
            most = max_chars_per_token
        else:
            continue
        if len(word) <= most * len(encoding.encode_ordinary(word)):
            found.append((m.start(), 3, m.end()))
    return found


def find_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> tuple[list, list]:
    """The pattern spans, and all spans: a random string that overlaps a
    pattern span is already reported by it."""
    base = pattern_spans(text)
    extra = [s for s in random_spans(text, encoding, max_chars_per_token)
             if not any(s[0] < end and start < s[2] for start, _, end in base)]
    return base, sorted(base + extra)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_report(text: Column, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None,
                  max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> Column:
    """Struct of what a text reveals: matches per key pattern, a SHA-256 of the
    pattern spans, and all spans as ``kind:start:end`` in code points, the end
    exclusive. A null or empty text has no spans."""
    ranks = read_tokenizer_file(vocabulary, folder)

    @F.pandas_udf(REPORT)
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks)
        for texts in batches:
            rows = []
            for value in texts:
                base, spans = find_spans(value or "", encoding, max_chars_per_token)
                kinds = [kind for _, kind, _ in base]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                             hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return report(text)


def redacted(text: Column, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None,
             max_chars_per_token: float = MAX_CHARS_PER_TOKEN, mark: str = "<secret>") -> Column:
    """The text with every span replaced by ``mark``; null stays null."""
    ranks = read_tokenizer_file(vocabulary, folder)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            out = []
            for value in texts:
                spans = find_spans(value, encoding, max_chars_per_token)[1] if value else []
                if spans:
                    parts, done = [], 0
                    for start, _, end in spans:
                        if start >= done:
                            parts += [value[done:start], mark]
                        done = max(done, end)
                    value = "".join(parts) + value[done:]
                out.append(value)
            yield pd.Series(out, dtype=object)

    return redact(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with their secrets masked and, if there is an n_chars
    column, the new lengths in it."""
    masked = docs.withColumn("text", redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
