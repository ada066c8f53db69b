"""Token counts that mostly need no merging: pre-tokens that are vocabulary entries count one each.

Once per vocabulary it is proved which of its strings really come out as a single token when encoded
alone. Pre-tokens among them are counted by lookup; only the others go through the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tagpulse.llm import text as X

#: Counts of merged words that a task remembers before it starts afresh.
REMEMBERED = 400_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that are one pre-token and that the tokenizer gives back as one token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = [text for text in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if "�" not in text]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for text, e in zip(texts, encoded) if text and len(e.ids) == 1 and len(X.pre_tokens(text)[1]) == 2]


def _hashes(text: str) -> tuple[np.ndarray, list[int]]:
    points, cuts = X.pre_tokens(text)
    return X.span_hashes(points, cuts[:-1], cuts[1:]), cuts


def token_counts(docs: DataFrame, tokenizer_json: str, keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file. Its special strings count as the
    single tokens they are. Null and empty texts have no bytes and no tokens; repeated rows count alike.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    single = np.unique(np.array([_hashes(text)[0][0] for text in whole_tokens(tokenizer)], np.uint64))
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, single, special))
    state: dict = {}

    def count(column: pa.Array) -> list[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        json, single, special = shared.value
        if not state:
            state.update(tokenizer=Tokenizer.from_str(json), merged={})
        tokenizer, merged = state["tokenizer"], state["merged"]
        sizes, totals = [], []
        for value in column:
            text = value.as_py() or ""
            sizes.append(len(text.encode()))
            if any(s in text for s in special):
                totals.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
                continue
            hashes, cuts = _hashes(text)
            place = np.minimum(np.searchsorted(single, hashes), len(single) - 1)
            rest = np.flatnonzero(single[place] != hashes) if len(single) else np.arange(len(hashes))
            keys = hashes[rest].tolist()
            new = {h: i for h, i in zip(keys, rest.tolist()) if h not in merged}
            if new:
                words = [text[cuts[i]:cuts[i + 1]] for i in new.values()]
                merged.update(zip(new, (len(e.ids) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False))))
            totals.append(len(hashes) - len(rest) + sum(map(merged.__getitem__, keys)))
            if len(merged) > REMEMBERED:
                merged.clear()
        return [pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())]

    return X.add_columns(docs, list(keep), count, "n_bytes long, n_tokens long")


def tokenizer_file(folder: str | None = None) -> str:
    """The English byte-level tokenizer in ``folder``, which defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
