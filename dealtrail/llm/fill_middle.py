"""Fill-in-the-middle training texts: a document's middle is moved to its end.

A text is cut into units (a word with the white space before it; white space at the end is a unit of
its own). Two cut points, drawn from a hash of the document's id, part the units into prefix, middle
and suffix. All of it works on whole Arrow batches: the units of a batch are one array over the
batch's text buffer, each unit knows its document and its ordinal there, and each part is filtered by
role and joined again per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.llm.common import SPACE, per_batch

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
_SPACES = np.isin(np.arange(256), np.frombuffer(SPACE, np.uint8))


def split_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text; they share the texts' buffer, so nothing is copied."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    space = _SPACES[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    starts[offsets] = True
    cuts = np.flatnonzero(starts)
    units = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), texts.buffers()[2] or pa.py_buffer(b"")])
    return pa.LargeListArray.from_arrays(np.searchsorted(cuts, offsets), units)


def joined(units: pa.Array, parents: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """Per document, its ``chosen`` units joined again."""
    ends = np.cumsum(np.bincount(parents[chosen], minlength=n))
    lists = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())


def _dice(seed: int) -> Column:
    """Four numbers of 32 bits drawn from each document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the documents (doc_id, text), ``suffix_first`` percent of these with the
    suffix before the prefix; return doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as
    it is, with null lengths. Null and empty texts and texts that hold one of the marks stay plain.
    The same id gives the same draw, also in repeated rows; a null id draws as an empty one. Other
    columns are ignored and an empty table gives no rows.
    """
    def rearrange(batch: pa.RecordBatch) -> dict:
        texts = pc.fill_null(batch.column(1), "")
        lists = split_units(texts)
        units, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        n = pc.list_value_length(lists).to_numpy()
        dice = batch.column(2).flatten().to_numpy().reshape(-1, 4)
        cuts = np.sort(dice[:, :2] % (n + 1)[:, None], axis=1)
        plain = pc.match_substring_regex(texts, "|".join(MARKS)).to_numpy(zero_copy_only=False) | (n == 0) | (dice[:, 2] % 100 >= percent)
        ordinal = np.arange(len(units)) - lists.offsets.to_numpy()[parents]
        role = (ordinal >= cuts[parents, 0]).astype(np.int8) + (ordinal >= cuts[parents, 1])
        role[plain[parents]] = -1
        prefix, middle, suffix = (joined(units, parents, role == k, len(n)) for k in range(3))
        spm = dice[:, 3] % 100 < suffix_first
        join = lambda *parts: pc.binary_join_element_wise(*[pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in parts], pa.scalar("", pa.large_string()))
        moved = pc.if_else(pa.array(spm), join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
        chars = lambda x: pc.if_else(pa.array(plain), pa.scalar(None, pa.int64()), pc.utf8_length(x))
        return {
            "doc_id": batch.column(0), "n": n, "form": np.where(plain, "plain", np.where(spm, "spm", "psm")),
            "prefix_chars": chars(prefix), "middle_chars": chars(middle), "output": pc.if_else(pa.array(plain), texts.cast(pa.large_string()), moved).cast(pa.string()),
        }

    return per_batch(docs.select("doc_id", "text", _dice(seed)), rearrange,
                     "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text, from a training text and its form."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    parts = F.split(output, "|".join(MARKS))
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
