"""Turn conversations into training text with a loss mask, and read them back.

A template declares the control strings around a turn, the roles that are
learned, and which role may follow which.  Control strings inside a text or a
role are escaped, so the formatted text has one reading only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Both control strings begin with ``<|``; ``opening`` is followed by the role and a line feed."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; the empty string stands for the beginning.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, however many there are."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """``conv_id``, ``valid``, ``segments`` and ``formatted`` for each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    segment is a piece of text with its ``loss`` flag, and ``formatted`` is all
    segments joined.  ``valid`` tells whether the roles follow the template's
    order and end with a learned role; invalid conversations are formatted too.  Null
    texts and roles count as empty.  Rows with the same turn are ordered by
    role and text, and repeated rows stay.
    """
    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(rows)).alias("turns"))
    follows = F.create_map(*[x for role, after in template.follows.items()
                             for x in (F.lit(role), F.array(*map(F.lit, after)))])
    state = F.aggregate("turns", F.lit(""), lambda now, t: F.when(
        F.array_contains(F.try_element_at(follows, now), t["role"]), t["role"]).otherwise("invalid order"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.closing), F.lit(False)))))
    return (chats.select("conv_id", state.isin(*template.learned).alias("valid"), segments.alias("segments"))
            .withColumn("formatted", _joined(F.transform("segments", lambda s: s["text"]))))


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds."""
    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.substr(piece, F.lit(len(template.opening) + 1), line - len(template.opening) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substr(piece, line + 1)).alias("text"))

    pieces = F.split(formatted, template.closing.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it stood in the conversation."""
    return _joined(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Lengths and digests of each conversation, read back from its formatted text."""
    chats = format_chats(turns).select("conv_id", "valid", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                       learned_text(F.col("segments")).alias("learned"))
    told = _joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
