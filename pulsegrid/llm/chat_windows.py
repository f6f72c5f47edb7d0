"""Format conversations as training windows of bounded length.

A conversation is cut between turns into windows that fit a token budget. Each
window starts with the conversation's system turns, repeats some of the turns
before it as history, and then takes new turns. Only assistant turns that are
new in a window carry loss, so every assistant text is a target exactly once.

The template marks turns with control strings. A backslash before a control
string in a turn's own text, and before every backslash there, keeps the text
apart from the template, and :func:`parse_window` gives the turns back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_CONTROL = re.compile(r"\\|### |</turn>")
_TURN = re.compile(r"### ((?:\\.|[^\\\n])*?):\n((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _name(role: str) -> str:
    """A role in its header: colons and line ends are escaped too."""
    return re.sub(r"([:\n])", r"\\\1", escape(role))


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its own text begins and ends in it."""
    head, body = f"{OPEN}{_name(role)}:\n", escape(text)
    return f"{head}{body}{CLOSE}\n", len(head), len(head) + len(body)


def parse_window(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def choose_spans(costs: list[int], system: list[bool], budget: int, history: int) -> list[tuple[list[int], int]]:
    """Turns of each window, and how many of them are repeated.

    ``costs`` are token counts. Prefix sums find the longest run of new turns
    that fits after the system turns; turns before it are repeated while they
    fit in ``history`` tokens and leave room for one new turn. A turn that
    exceeds the budget alone still gets a window.
    """
    sums = [0]
    for cost in costs:
        sums.append(sums[-1] + cost)
    windows, first, total = [], 0, len(costs)
    while first < total:
        kept = [i for i in range(first) if system[i]]
        room = budget - sum(costs[i] for i in kept)
        start = first
        while start > 0 and sums[first] - sums[start - 1] <= history and sums[first + 1] - sums[start - 1] <= room:
            start -= 1
        repeated = [i for i in kept if i < start] + list(range(start, first))
        spent = sum(costs[i] for i in repeated)
        end = first + 1
        while end < total and spent + sums[end + 1] - sums[first] <= budget:
            end += 1
        windows.append((repeated + list(range(first, end)), len(repeated)))
        first = end
    return windows


def _format(tokenizer: str, budget: int, history: int):
    def run(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer)
        encoder.encode_special_tokens = True
        for rows in groups:
            out = []
            for conv, turns in zip(rows["conv_id"], rows["turns"], strict=True):
                roles = [t["role"] or "" for t in turns]
                parts = [format_turn(role, t["text"] or "") for role, t in zip(roles, turns, strict=True)]
                costs = [len(e.ids) for e in encoder.encode_batch([p[0] for p in parts], add_special_tokens=False)]
                spans = choose_spans(costs, [r == "system" for r in roles], budget, history)
                for number, (chosen, repeated) in enumerate(spans):
                    at, masks = 0, []
                    for place, i in enumerate(chosen):
                        text, low, high = parts[i]
                        if place >= repeated and roles[i] == "assistant":
                            masks.append({"start": at + low, "end": at + high})
                        at += len(text)
                    out.append((conv, number, repeated, sum(costs[i] for i in chosen), "".join(parts[i][0] for i in chosen), masks))
            yield pd.DataFrame(out, columns=["conv_id", "window", "repeated", "tokens", "formatted", "loss"])

    return run


def chat_windows(conversations: DataFrame, tokenizer: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training windows of all conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (from 0), ``repeated`` (turns at its start
    that earlier windows held), ``tokens``, ``formatted`` and ``loss``, the code
    point spans that carry loss. Turns are ordered by ``turn``, then role and
    text, nulls first; rows that repeat a turn are turns of their own. Null
    roles and texts count as empty. Rows with a null ``conv_id`` form one
    conversation. An empty table gives an empty result.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (
        conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .mapInPandas(
            _format(tokenizer, budget, history),
            f"conv_id {kind}, window int, repeated int, tokens bigint, formatted string, "
            "loss array<struct<start: int, end: int>>",
        )
    )
