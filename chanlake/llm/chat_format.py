"""Chat training text from conversations in different layouts, in DataFrame functions only.

A layout is recognised by a hash of the nested field paths that a table has; the hash
selects a declarative mapping to canonical turns of role and text. Turns are written with
control strings around them. The same strings inside a text are escaped, so a text can
never start or end a turn, and reading back gives the original.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


class Layout(NamedTuple):
    """``paths`` identify it. ``turns`` lists (role, fields joined to its text); with
    ``items``, turns are an array of structs and ``turns`` is its (role, text) fields."""

    paths: tuple[str, ...]
    turns: tuple
    items: str | None = None


LAYOUTS = (
    Layout(("role", "text", "turn"), ("role", "text")),
    Layout(("messages[].content", "messages[].role"), ("role", "content"), "messages"),
    Layout(("conversations[].from", "conversations[].value"), ("from", "value"),
           "conversations"),
    Layout(("instruction", "input", "output"),
           (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("instruction", "output"),
           (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("prompt", "response"), (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("prompt", "completion"), (("user", ("prompt",)), ("assistant", ("completion",)))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


BY_FINGERPRINT = {fingerprint(set(layout.paths)): layout for layout in LAYOUTS}


def field_paths(kind: T.DataType, path: str = "") -> set[str]:
    """Paths of all leaves of a type, as ``a.b`` and ``a[].b``."""
    if isinstance(kind, T.StructType):
        return {p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))}
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return {path}


def matching_layouts(schema: T.StructType) -> list[Layout]:
    """Layouts whose field paths ``schema`` has, those with more fields first; other
    fields do not matter."""
    there = field_paths(schema)
    found = {fingerprint(there & set(layout.paths)) for layout in LAYOUTS}
    return sorted((BY_FINGERPRINT[f] for f in found & BY_FINGERPRINT.keys()),
                  key=lambda layout: (-len(layout.paths), layout.paths))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


def _mapped(layout: Layout) -> Column:
    """The turns of one row in ``layout``; an absent optional part leaves no trace."""
    if layout.items:
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        role, text = layout.turns
        return F.transform(F.col(layout.items), lambda m: _turn(
            F.coalesce(names[m[role]], m[role]), m[text]))
    if layout.turns == ("role", "text"):
        return F.array(_turn(F.col("role"), F.col("text")))
    return F.array(*[_turn(F.lit(role), F.concat_ws("\n", *[
        F.nullif(F.col(f), F.lit("")) for f in fields])) for role, fields in layout.turns])


def _fit(layout: Layout) -> Column:
    """Twice the number of the layout's fields that a row has, and one if it has all."""
    fields = {path.split("[")[0] for path in layout.paths}
    there = sum(F.col(f).isNotNull().cast("int") for f in fields)
    return 2 * there + (there == len(fields)).cast("int")


def canonical_turns(rows: DataFrame) -> Column:
    """Array of (role, text) for each row of ``rows``, whatever layout it has.

    In a table that merges layouts, a row is in the one of which it has most fields, of
    equal ones in one that is complete. Its other fields count as empty, so a null costs no
    text. A row with no field of any layout has no turns. Null roles and texts are empty.
    """
    layouts = matching_layouts(rows.schema)
    if not layouts:
        raise ValueError(f"no known conversation layout in {sorted(field_paths(rows.schema))}")
    if len(layouts) == 1:
        turns = _mapped(layouts[0])
    else:
        fits = [_fit(layout) for layout in layouts]
        best = F.greatest(*fits)
        turns = F.coalesce(*[F.when((fit == best) & (best > 0), _mapped(layout))
                             for fit, layout in zip(fits, layouts)])
    return F.coalesce(turns, F.array().cast("array<struct<role: string, text: string>>"))


def gathered(rows: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One conversation per ``key`` from rows that each hold a part of it: key and turns.

    Rows of equal ``order`` follow their role and text; null keys are one conversation.
    """
    parts = rows.select(F.col(key), F.struct(F.col(order).alias("at"),
                                             canonical_turns(rows).alias("turns")).alias("part"))
    return parts.groupBy(key).agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        key, F.flatten("parts.turns").alias("turns"))


def escape(text: Column) -> Column:
    """``text`` without the string ``<|``: one more backslash inside every ``<\\*|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def with_template(conversations: DataFrame, turns: str = "turns") -> DataFrame:
    """``pieces`` in place of ``turns``: the formatted text in order, each piece with its
    loss mask. Only texts of the assistant are under the loss."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.flatten(F.transform(F.col(turns), lambda t: F.array(
        piece(F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == TRAINED_ROLE),
        piece(F.lit(END), F.lit(False)))))
    return conversations.select(*[c for c in conversations.columns if c != turns],
                                pieces.alias("pieces"))


def joined(pieces: Column) -> Column:
    """The text of ``pieces`` as one string."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, found by its control strings alone."""
    def turn(body: Column) -> Column:
        head = F.substring_index(body, "\n", 1)
        return F.struct(_role_of(F.substr(head, F.lit(len(START) + 1))).alias("role"),
                        unescape(F.substr(body, F.length(head) + 2)).alias("text"))

    ended = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), turn)


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations and describe what reading the result back gives.

    Per conv_id: number of turns, digest of roles and texts, length and digest of the
    text under the loss, and length of the formatted text.
    """
    done = with_template(gathered(rows)).select("conv_id", "pieces", joined(
        F.col("pieces")).alias("formatted"))
    loss = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    read = done.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(loss, "").alias("loss"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
