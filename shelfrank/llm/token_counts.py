"""Incremental token counting, so that cleaning a corpus does not require re-tokenising all of it.

Each document's segment tree is stored in a column that can be persisted and reused by later runs.
"""

import base64
from functools import partial

import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import Kernel, annotate, read_tokenizer_file, valid_utf8_text
from shelfrank.llm.token_tree import PRE_TOKEN_PATTERN, TokenCounter, TokenTree
from shelfrank.operators.staging import stage_in_folders
from shelfrank.params import require_at_least

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<start: int, stop: int, replacement: string>>"
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>, checksum: bigint>"


def make_token_counter(ranks_bytes: bytes) -> TokenCounter:
    """Return a function that counts the tokens in a text. Special token strings are treated as ordinary text."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_bytes.splitlines())
    }
    encode = tiktoken.Encoding(
        "corpus", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    return lambda text: len(encode(text))


def _count_row_tokens(
    row: dict, count: TokenCounter, leaf_chars: int, vocabulary: int
) -> tuple:
    def compute_checksum(text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode(), vocabulary) >> 1

    text, cached_tree, encoded_chars = row["text"] or "", row["tree"], 0
    if cached_tree and cached_tree["checksum"] == compute_checksum(text):
        tree = TokenTree(text, cached_tree["chars"], cached_tree["tokens"])
    else:
        tree = TokenTree.of(text, count, leaf_chars)
        encoded_chars = len(text)
    n_tokens_before = tree.tokens[1]
    for edit in row["edits"] or []:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), tree.chars[1])
            replacement = edit["replacement"] or ""
            stop = min(max(edit["stop"] or 0, start), tree.chars[1])
            encoded_chars += tree.replace(start, stop, replacement, count, leaf_chars)
    text = tree.text()
    tree_struct = {
        "chars": tree.chars,
        "tokens": tree.tokens,
        "checksum": compute_checksum(text),
    }
    return (
        None if row["text"] is None and not text else text,
        n_tokens_before,
        tree.tokens[1],
        encoded_chars,
        tree_struct,
    )


def count_tokens(
    documents: DataFrame,
    edits: str | None = None,
    trees: str | None = None,
    ranks_path: str | None = None,
    leaf_chars: int = 160,
) -> DataFrame:
    """Apply the edits to `text` and add `n_tokens_before`, `n_tokens`, `encoded_chars` and `token_tree`.

    edits: a column of EDITS_TYPE. Each edit is applied to the result of the previous one, with positions clamped
        to the text. An edit with a null start is skipped; a null stop inserts, and a null replacement deletes.
    trees: a column with the `token_tree` of an earlier run. If given, only text around the edits is re-encoded, as
        reported by `encoded_chars`. A tree that is null or does not match the text or vocabulary is rebuilt.
    ranks_path: path to a byte-level BPE vocabulary in tiktoken format. Defaults to a file in TOKENIZER_DIR.

    Counts always match those from encoding the full text. A null text is treated as empty.
    """
    require_at_least(1, leaf_chars=leaf_chars)
    ranks_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(ranks_path, DEFAULT_RANKS_FILE)
    )

    def make_kernel() -> Kernel:
        vocabulary_hash = xxhash.xxh3_64_intdigest(ranks_broadcast.value)
        process_row = partial(
            _count_row_tokens,
            count=make_token_counter(ranks_broadcast.value),
            leaf_chars=leaf_chars,
            vocabulary=vocabulary_hash,
        )

        def kernel(rows: pa.StructArray) -> zip:
            return zip(*map(process_row, rows.to_pylist()), strict=True)

        return kernel

    inputs = F.struct(
        valid_utf8_text().alias("text"),
        (F.col(trees) if trees else F.lit(None)).cast(TREE_TYPE).alias("tree"),
        (F.col(edits) if edits else F.lit(None)).cast(EDITS_TYPE).alias("edits"),
    )
    schema = f"text string, n_tokens_before bigint, n_tokens bigint, encoded_chars bigint, token_tree {TREE_TYPE}"
    return annotate(documents, inputs, schema, make_kernel)


def materialize_token_counts(
    documents: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Persist the result of `count_tokens` to the shared folder for the lifetime of the application.

    Later edit passes can reuse its `token_tree`, and losing an executor never causes texts to be re-encoded.
    """
    return stage_in_folders(count_tokens(documents, ranks_path=ranks_path))
