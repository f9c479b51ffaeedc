"""Formatting conversations with any chat template, and finding what each turn added.

A template is a function from a list of messages to a text. It is treated as a black box: the
operator renders a conversation's turns one more at a time and compares each output with the one
before. What follows the earlier output is the new turn's span. An output that does not begin with
the earlier one means that the template rewrites history, which is reported for that turn. The part
of a span that holds the message itself is found by rendering the turn with two other texts: what
both have in common is the template's own.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]  # role, text
Template = Callable[[list[Message]], str]

END = "</turn>"
SAFE_COLON = "\\:"
_CONTROL = re.compile(r"\\|</turn>|#{3,}")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any of the template's control strings; ``unescape`` gives it back."""
    return _CONTROL.sub(lambda m: "<\\" + m[0][1:] if m[0] == END else "".join("\\" + c for c in m[0]), text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def turn_by_turn(template: Template) -> Template:
    """Declares that ``template`` renders every turn by itself, whatever stands before it."""
    template.turn_by_turn = True
    return template


@turn_by_turn
def marked_turns(messages: list[Message]) -> str:
    """The default template: ``### role: text</turn>`` on a line of its own, control strings escaped."""
    return "".join(f"### {escape(role).replace(':', SAFE_COLON)}: {escape(text)}{END}\n" for role, text in messages)


def read_turns(formatted: str) -> Iterator[Message]:
    """The messages in a text that ``marked_turns`` has made."""
    at = 0
    while at < len(formatted):
        head = _TURN.match(formatted, at)
        end = formatted.index(END, head.end())
        yield unescape(head[1]), unescape(formatted[head.end():end])
        at = end + len(END) + 1


def shared_start(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


def turn_span(template: Template, before: list[Message], earlier: str, message: Message) -> tuple[str, str, int, int, bool]:
    """The whole output with ``message`` added, its new part, where in that its text lies, and if history was kept."""
    role, text = message
    whole = template([*before, message])
    kept = whole.startswith(earlier)
    new = whole[len(earlier):] if kept else whole[shared_start(whole, earlier):]
    one, other = template([*before, (role, "x")]), template([*before, (role, "y")])
    head = shared_start(one, other) - (len(whole) - len(new))
    tail = shared_start(one[::-1], other[::-1])
    return whole, new, max(0, head), max(0, len(new) - tail), kept


class Renderer:
    """Renders one conversation, turn by turn; ``ready`` are the finished rows.

    A turn's piece is what the output gains when the turn is added to all before it. For a template declared to render
    turns independently, each turn is rendered alone, and the declaration is verified: after 1, 2, 4, 8 and so on turns and
    at the end, the whole prefix must equal the pieces so far. Rows wait for that. If it fails, the turns since the last
    success, and all later ones, are rendered with all turns before them. That holds for conversations of any length;
    memory is in proportion to the longest one.
    """

    def __init__(self, template: Template, alone: bool):
        self.template, self.alone = template, alone
        self.before, self.earlier, self.place = [], template([]), 0
        self.waiting: list[tuple[Message, tuple]] = []
        self.ready = []

    def add(self, message: Message) -> None:
        if not self.alone:
            self.earlier, *found = turn_span(self.template, self.before, self.earlier, message)
            self.before.append(message)
            self._finish(message, found)
            return
        _, *found = turn_span(self.template, [], self.template([]), message)
        self.waiting.append((message, found))
        turns = len(self.before) + len(self.waiting)
        if turns & (turns - 1) == 0:
            self.verify()

    def verify(self) -> None:
        """Lets the waiting rows go if the whole prefix is made of the turns' own pieces, else renders them anew."""
        waiting, self.waiting = self.waiting, []
        if not waiting:
            return
        whole = self.template([*self.before, *(message for message, _ in waiting)])
        self.alone = whole == self.earlier + "".join(found[0] for _, found in waiting)
        for message, found in waiting:
            if self.alone:
                self.before.append(message)
                self._finish(message, found)
            else:
                self.add(message)
        if self.alone:
            self.earlier = whole

    def _finish(self, message: Message, found: list) -> None:
        new, start, stop, kept = found
        self.ready.append((self.place, message[0], new, start, stop, not kept))
        self.place += 1


def _formatter(template: Template, alone: bool):
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
    names = ["conversation", "place", "role", "piece", "start", "stop", "rewrites"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], names=names)

    def format_turns(batches):
        current, renderer = None, None
        for batch in batches:
            out = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns[:3])):
                if renderer is None or conv != current:
                    if renderer:
                        renderer.verify()
                        out += [(current, *row) for row in renderer.ready]
                    current, renderer = conv, Renderer(template, alone)
                renderer.add((role or "", text or ""))
            if renderer:
                out += [(current, *row) for row in renderer.ready]
                renderer.ready = []
            yield table(out)
        if renderer:
            renderer.verify()
            yield table([(current, *row) for row in renderer.ready])
    return format_turns


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", template: Template = marked_turns) -> DataFrame:
    """(conversation, place, role, piece, start, stop, rewrites): one row per turn, each conversation's in order.

    A conversation's text is its pieces one after the other; ``piece[start:stop]`` is the turn's own text as the
    template wrote it, the part to train on if the role is the assistant's. ``rewrites`` marks a turn whose rendering
    changed text that stood before it. Turns go by ``turn`` (nulls first), then role and text; repeated rows are
    repeated turns, null roles and texts are empty.

    Turns without a conversation id form a conversation of their own.

    Every turn is rendered with all turns before it, so the work grows with the square of a conversation's length.
    Templates declared ``turn_by_turn`` get each turn alone and whole prefixes of doubling length as a check (see
    ``Renderer``): time and memory are then in proportion to a conversation's length.
    """
    ordered = (turns.select(F.col(conversation).cast("long").alias("conversation"), F.col(role).cast("string").alias("role"),
                            F.col(text).cast("string").alias("text"), F.col(turn).alias("turn"))
               .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text"))
    return ordered.mapInArrow(_formatter(template, getattr(template, "turn_by_turn", False)), "conversation long, place long, role string, piece string, "
                                                            "start long, stop long, rewrites boolean")


def _digests(batches):
    """Reads formatted conversations back, turn by turn."""
    def row():
        return [conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

    started, conv, done = False, None, []
    for batch in batches:
        for name, place, piece, start, stop in zip(*(batch.column(c).to_pylist() for c in ("conversation", "place", "piece", "start", "stop"))):
            if place == 0:
                if started:
                    done.append(row())
                started, conv, n, loss_chars, chars, turns, loss = True, name, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, text in read_turns(piece):
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
                if role == "assistant":
                    masked = unescape(piece[start:stop])
                    loss.update(masked.encode())
                    loss_chars += len(masked)
            chars += len(piece)
        if len(done) > 1000:
            yield _table(done)
            done = []
    if started:
        done.append(row())
    yield _table(done)


def _table(rows: list[list]) -> pa.RecordBatch:
    kinds = {"conversation": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds.values())], names=list(kinds))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its text as ``marked_turns`` wrote it says: turns, digests and lengths.

    ``formatted`` comes from ``format_conversations`` as it is: its rows are still in order.
    """
    return formatted.mapInArrow(_digests, "conversation long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
