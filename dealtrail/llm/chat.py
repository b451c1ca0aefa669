"""Chat logs to training text: fold events into final messages, then render them.

A log holds events, each about one message of one conversation: ``delta`` adds streamed text,
``edit`` replaces the message's text and ``regenerate`` discards it, so that later deltas write it
anew. A message's text is what its last replacement and the deltas after it say.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that models read as control tokens. Inside texts a backslash goes after their first
# character; texts that already hold such a form get one backslash more, so it can be undone.
_CONTROL = r"(/?(?:s>|INST\]))"
_TURN = re.compile(r"<s>((?:[^\\\n]|\\.)*)\n(.*?)</s>\n", re.S)


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of ``events``: conv_id, message (its place in
    the conversation), seq, kind, role, text.

    Events that repeat in all columns count once, as logs may deliver them again; events with equal
    seq apply in order of kind and text. The role is the last one given. Null texts are empty and a
    null or other kind counts as ``delta``. Other columns are ignored.

    Each message is folded for itself, so a long conversation is spread over many tasks.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("anew"))
    # null seq sorts first in the array, and F.max over the structs agrees with that order.
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(event)).alias("events"), F.max_by("role", F.when(F.col("role").isNotNull(), F.coalesce("seq", F.lit(-1)))).alias("role"))
    start = F.expr("coalesce(array_max(transform(events, (e, i) -> if(e.anew, i, 0))), 0)")
    return folded.withColumn("start", start).select(
        "conv_id", "message", "role",
        F.expr("array_join(transform(slice(events, start + 1, size(events)), e -> if(e.kind <=> 'regenerate', '', e.text)), '')").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per message: its ``formatted`` text and where in it the loss applies.

    A turn reads ``<s>role``, a line feed, the text, ``</s>`` and a line feed. A conversation's
    training text is its turns in order. ``loss_start`` and ``loss_chars`` (code points) cover the
    text of assistant messages and nothing of other roles.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit("<s>"), role, F.lit("\n"))
    text = F.regexp_replace("text", r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")
    return messages.select(
        "conv_id", "message", F.concat(head, text, F.lit("</s>\n")).alias("formatted"),
        F.length(head).cast("bigint").alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length(text)).otherwise(0).cast("bigint").alias("loss_chars"))


def unescape(text: str) -> str:
    return re.sub(r"([<\[])(\\*)\\" + _CONTROL, r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a training text."""
    role = lambda x: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], x)
    return [(role(a), unescape(b)) for a, b in _TURN.findall(formatted)]


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of every conversation, read from its training text: conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars. One turn is in memory at a time."""
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list | None = None
        for batch in batches:
            done = []
            for conv, formatted, start, n in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4)), strict=True):
                if now is None or conv != now[0]:
                    if now:
                        done.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(formatted):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                learned = unescape(formatted[start : start + n])
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(formatted)
            yield rows(done)
        if now:
            yield rows([now])

    def rows(done: list) -> pa.RecordBatch:
        columns = [[x[k].hexdigest() if k in (2, 4) else x[k] for x in done] for k in range(6)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
