"""Repairing the turn structure of chat transcripts at the least cost.

A model learns from transcripts that go user, assistant, user, assistant, after at most one system turn. Real logs
have lost, repeated, emptied and mislabelled turns. Every conversation is read once in turn order. A small
dynamic program over the roles said so far weighs four edits for each turn: keep it (0), give it another role (2),
delete it (3), or insert an empty turn before it (2).

Rows are dealt by conversation and sorted by turn, so the program's state runs on from one Arrow batch to the next and
no conversation is held as a group. What is needed to trace the cheapest edits back is four bytes a turn. A giant
conversation writes these bytes and its turns to the shared folder piece by piece and reads them back at its end.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder, read_file, remove_file, write_file
from tillpoint.llm.words import map_batches

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: A conversation's turns are held in memory up to this many bytes, then written out.
PIECE_BYTES = 16 << 20
OUT_ROWS, OUT_BYTES = 2000, 4 << 20

WHITE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: What may follow nothing, a system turn, a user turn, an assistant turn; a transcript may end in ``ENDS`` only.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ENDS = (START, ASSISTANT)
LEGAL = {"su", "ua", "au"}


@dataclass(frozen=True)
class Move:
    """How one turn takes the transcript from a state to another: inserted turns first, then what happens to the turn."""

    before: int
    after: int
    cost: int
    edits: str


def _inserted(state: int, count: int) -> int:
    for _ in range(count):
        state = USER if "u" in FOLLOWS[state] else ASSISTANT
    return state


def _moves() -> tuple[list[Move], dict[tuple[str, bool], list[int]]]:
    """All moves, and which of them are open to a turn, by the initial of its role (``-``: must go) and whether it is truncated."""
    moves, options = [], {}
    for initial in "sua?-":
        for truncated in (False, True):
            best: dict[tuple[int, int], Move] = {}
            for before in range(4):
                for count in range(3):
                    here = _inserted(before, count)
                    ways = [(here, DELETE, "D")]
                    if initial != "-":
                        ways += [(FOLLOWS[here][initial], truncated * TRUNCATED, "K")] if initial in FOLLOWS[here] else []
                        ways += [(FOLLOWS[here][r], REROLE + truncated * TRUNCATED, "R") for r in ROLES if r in FOLLOWS[here]]
                    for after, cost, edit in ways:
                        move = Move(before, after, cost + INSERT * count, "I" * count + edit)
                        old = best.get((before, after), move)
                        best[before, after] = min(old, move, key=lambda m: (m.cost, m.edits))
            options[initial, truncated] = list(range(len(moves), len(moves) + len(best)))
            moves += best.values()
    return moves, options


MOVES, OPTIONS = _moves()


@dataclass
class Transcript:
    """The turns of one conversation read so far, and the cheapest edits that lead to each state."""

    conversation: int | None
    folder: str
    piece_bytes: int
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    turns: int = 0
    low: int | None = None
    high: int | None = None
    role: str | None = None
    #: Per state: the least cost, and the rank of its edits among those of all states in text order.
    reached: dict[int, tuple[int, int]] = field(default_factory=lambda: {START: (0, 0)})
    held: list[tuple] = field(default_factory=list)
    back: bytearray = field(default_factory=bytearray)
    size: int = 0
    pieces: list[tuple[str, str]] = field(default_factory=list)

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        said = text.rstrip(WHITE)
        truncated = bool(said) and not again and said[-1] not in ".!?"
        self.blank += not said
        self.duplicate += bool(said) and again
        self.truncated += truncated
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in LEGAL
        self.role = role
        if turn is not None:
            self.turns += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn
        initial = "-" if again or not said else role[:1] if role[:1] in ("s", "u", "a") else "?"
        self._advance(OPTIONS[initial, truncated])
        self.held.append((turn, role, text))
        self.size += len(text) + len(role) + 100
        if self.size > self.piece_bytes:
            self._write_piece()

    def _advance(self, options: list[int]) -> None:
        best: dict[int, tuple] = {}
        for code in options:
            move = MOVES[code]
            if move.before in self.reached:
                cost, rank = self.reached[move.before]
                way = (cost + move.cost, rank, move.edits, code)
                if move.after not in best or way < best[move.after]:
                    best[move.after] = way
        # Edits of equally many turns never begin one another, so their order stays whatever follows.
        order = {after: i for i, after in enumerate(sorted(best, key=lambda a: best[a][1:3]))}
        self.reached = {after: (way[0], order[after]) for after, way in best.items()}
        self.back += bytes(best[state][3] if state in best else 255 for state in range(4))

    def _write_piece(self) -> None:
        table = pa.table(dict(zip(("turn", "role", "text"), zip(*self.held))),
                         schema=pa.schema([("turn", pa.int64()), ("role", pa.string()), ("text", pa.large_string())]))
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema) as writer:
            writer.write_table(table, max_chunksize=OUT_ROWS)
        self.pieces.append((write_file(self.folder, ".turns", [out.getvalue()]), write_file(self.folder, ".back", [bytes(self.back)])))
        self.held, self.back, self.size = [], bytearray(), 0

    def cheapest(self) -> tuple[int, int, int]:
        """The least cost of a legal transcript, its last state, and how many turns to insert at its end."""
        ways = [(cost + INSERT * count, rank, count, state) for state, (cost, rank) in self.reached.items()
                for count in range(3) if _inserted(state, count) in ENDS]
        cost, _, count, state = min(ways)
        return cost, state, count

    def edited(self) -> Iterator[tuple[str, int | None, str, str]]:
        """Edit, turn, role and text of every turn in order, deleted and inserted ones included. Removes written pieces."""
        _, state, last = self.cheapest()

        def trace(back: bytes, state: int) -> tuple[bytearray, int]:
            codes = bytearray(len(back) // 4)
            for i in range(len(codes) - 1, -1, -1):
                codes[i] = back[4 * i + state]
                state = MOVES[codes[i]].before
            return codes, state

        held, at = trace(self.back, state)
        found = []
        for _, name in reversed(self.pieces):
            codes, at = trace(read_file(self.folder, name), at)
            found.append(codes)
        for (rows, back), codes in zip(self.pieces, reversed(found)):
            done = 0
            for batch in pa.ipc.open_stream(read_file(self.folder, rows)):
                yield from _apply(zip(*(c.to_pylist() for c in batch.columns)), codes[done : done + batch.num_rows])
                done += batch.num_rows
            remove_file(self.folder, rows)
            remove_file(self.folder, back)
        yield from _apply(self.held, held)
        yield from _inserts(state, last)


def _inserts(state: int, count: int) -> Iterator[tuple[str, None, str, str]]:
    for _ in range(count):
        state = _inserted(state, 1)
        yield "I", None, ROLES["u" if state == USER else "a"], ""


def _apply(turns: Iterator[tuple], codes: bytes) -> Iterator[tuple[str, int | None, str, str]]:
    for (turn, role, text), code in zip(turns, codes):
        move = MOVES[code]
        yield from _inserts(move.before, len(move.edits) - 1)
        edit = move.edits[-1]
        yield edit, turn, ROLES["u" if move.after == USER else "a"] if edit == "R" else role, text


def _transcripts(batches: Iterator[pa.RecordBatch], folder: str, piece_bytes: int) -> Iterator[Transcript]:
    """The conversations of a task one after another, each when its last turn has been read."""
    now = None
    for batch in batches:
        for conversation, turn, role, text, again in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conversation != now.conversation:
                if now is not None:
                    yield now
                now = Transcript(conversation, folder, piece_bytes)
            now.add(turn, role, text, again)
    if now is not None:
        yield now


def _read_in_order(turns: DataFrame, rows: Callable, schema: str, piece_bytes: int) -> DataFrame:
    """Deal ``turns`` by conversation, mark those whose role and text the conversation has had before, sort, and read on."""
    folder = new_folder(turns.sparkSession, "conversations")
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    dealt = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text")).repartition("conv_id")
    before = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = dealt.withColumn("again", F.row_number().over(before) > 1)
    read = functools.partial(rows, folder=folder, piece_bytes=piece_bytes)
    return map_batches(marked.sortWithinPartitions("conv_id", "turn", "role", "text", "again"), read, schema)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audit_rows(batches: Iterator[pa.RecordBatch], folder: str, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    rows = []
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    for t in _transcripts(batches, folder, piece_bytes):
        gaps = 0 if t.low is None else t.high - t.low + 1 - t.turns
        digest, audit, started = hashlib.sha256(), bytearray(), False
        for edit, _, role, text in t.edited():
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{chr(10) * started}{role}:{text}".encode())
                started = True
        rows.append((t.conversation, gaps, t.blank, t.duplicate, t.truncated, t.illegal, t.cheapest()[0], audit.decode(), digest.hexdigest()))
        if len(rows) == OUT_ROWS or len(audit) > OUT_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
            rows = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _turn_rows(batches: Iterator[pa.RecordBatch], folder: str, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string()), ("old_turn", pa.int64())])
    rows, size = [], 0
    for t in _transcripts(batches, folder, piece_bytes):
        place = 0
        for edit, turn, role, text in t.edited():
            if edit == "D":
                continue
            rows.append({"conv_id": t.conversation, "turn": place, "edit": edit, "role": role, "text": text, "old_turn": turn})
            place, size = place + 1, size + len(text)
            if len(rows) == OUT_ROWS or size > OUT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def repair_turns(turns: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The repaired transcripts of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    One row per turn that stays: ``turn`` counts from 0, ``edit`` is ``K`` (kept), ``R`` (given another role) or ``I``
    (inserted, with empty text), ``old_turn`` is the turn's number before. Turns without a visible character and those
    whose role and text the conversation has had before are deleted; all other edits are those of least cost, with
    roles going ``s?(ua)+`` by their initials or no turn left at all.

    Turns are taken by number, null first; turns with equal numbers by role and text. A null role or text reads as
    one space, so such a text is blank and such a role has to change. Rows without ``conv_id`` form one conversation.
    """
    return _read_in_order(turns, _turn_rows, "conv_id long, turn long, edit string, role string, text string, old_turn long", piece_bytes)


def audit_conversations(turns: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per conversation of ``turns`` (read as by ``repair_turns``): what is wrong with it and what mending takes.

    ``gaps``: numbers missing between the least and the greatest turn. ``blank``, ``duplicate``, ``truncated`` (not
    ending in ``.``, ``!`` or ``?``): turns by their first fault. ``illegal``: neighbouring turns whose roles may not follow
    each other. ``cost``: the edits' costs and one for each truncated turn left. ``audit``: a letter per edit in order (as
    in ``repair_turns``, and ``D`` for deleted); of equally cheap ones the first in text order. ``repaired_sha256``: of the
    repaired transcript's ``role:text`` lines. An empty table gives no rows.
    """
    return _read_in_order(turns, _audit_rows, "conv_id long, " + "".join(f"{c} long, " for c in COUNTS) + "audit string, repaired_sha256 string", piece_bytes)
