"""Count tokens of byte-pair encodings without producing token ids.

The tokenizer is read from a ``tokenizer.json`` file of the kind that lower-cases
text, drops white space, splits it into words by a pattern and merges byte
symbols within words. A word starts as one symbol per byte; merges always take
the adjacent pair of lowest rank, leftmost first. Symbols form a linked list
and pairs wait in a heap, so a word of n bytes takes n log n steps however long
it is. Each merge removes one symbol, so the count is the bytes minus the merges.

Defined cases: null and empty texts have no tokens. A special token's string
inside a text counts as that one token. Repeated rows are counted each.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CACHED_PIECES = 1 << 19


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def symbols_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain when every possible merge is done."""
    end = len(symbols)
    waiting = [
        (rank, i, pair)
        for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
        if (rank := ranks.get(pair)) is not None
    ]
    if not waiting:
        return end
    heapq.heapify(waiting)
    symbols = [*symbols, ""]
    after, before = list(range(1, end + 2)), list(range(-1, end))
    merges = 0
    while waiting:
        _, left, pair = heapq.heappop(waiting)
        right = after[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        symbols[left], symbols[right] = pair[0] + pair[1], ""
        following = after[left] = after[right]
        before[following] = left
        merges += 1
        for start, stop in ((before[left], left), (left, following)):
            if start >= 0 and stop < end:
                pair = symbols[start], symbols[stop]
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(waiting, (rank, start, pair))
    return end - merges


def keep(counts: dict[str, int], key: str, count: int) -> None:
    """Remember a count, unless the key is long; a full memory starts afresh."""
    if len(key) < 64:
        if len(counts) >= CACHED_PIECES:
            counts.clear()
        counts[key] = count


class TokenCounter(dict):
    """Counts tokens by the rules of one tokenizer file.

    As a dictionary it gives the tokens of a piece of text without spaces,
    counted when first asked for; a bounded number of pieces is kept.
    """

    def __init__(self, rules: str):
        super().__init__()
        spec = json.loads(rules)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.words: dict[str, int] = {}
        self.suffix, self.symbols = model["end_of_word_suffix"] or "", byte_symbols()

    def __missing__(self, piece: str) -> int:
        plain = unicodedata.normalize("NFC", piece)
        # One capital sigma at a time: its lower case must not depend on its place.
        plain = "σ".join(p.lower() for p in plain.split("Σ"))
        count = 0
        for word in self.word.findall(plain):
            if (size := self.words.get(word)) is None:
                symbols = [self.symbols[b] for b in word.encode()]
                symbols[-1] += self.suffix
                size = symbols_left(symbols, self.ranks)
                keep(self.words, word, size)
            count += size
        keep(self, piece, count)
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total = 0
        for special in self.special:
            if special in text:
                total += text.count(special)
                text = text.replace(special, " ")
        return total + sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _counter(rules: str) -> TokenCounter:
    return TokenCounter(rules)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Tokens of a text column; the vocabulary file is read once, by the caller."""
    with open(tokenizer_path, encoding="utf-8") as file:
        rules = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(rules.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(text)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Return id, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document."""
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col(text_col), tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of all documents; the folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, TOKENIZER_FILE))
