r"""Chat formatting: typed content parts flattened into one marked-up text per turn.

A turn holds an ordered list of parts: text, images, audio and documents. A
visitor writes texts as they are (escaped) and a numbered placeholder for
anything else, and notes what each placeholder refers to and how many tokens
it will expand to. A turn becomes

    <turn ROLE>TEXT</turn>

and a conversation is its turns one after another. Inside texts and roles,
``\``, ``<`` and ``>`` get a ``\`` before them. So an unescaped ``<`` only
ever belongs to the template, and every text can be read back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkferry.operators.clean import quoted

#: A part that isn't text: its kind, where it lies, and its size (pixels, seconds or pages).
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENTS = "array<struct<number:int,type:string,uri:string,tokens:long>>"
FORMATTED = f"formatted string, loss_start long, loss_end long, text_chars long, attachments {ATTACHMENTS}"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*+)>((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<").replace(">", "\\>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Collects one turn: its text with placeholders, and what they stand for.

    Image tokens count tiles of 512 by 512 pixels, audio tokens a rate per
    second and document tokens a rate per page; each attachment has one at least.
    """

    tile_tokens: int = 170
    second_tokens: int = 25
    page_tokens: int = 600
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    text_chars: int = 0

    def visit(self, part: dict) -> None:
        handler = getattr(self, f"visit_{part.get('type') or 'text'}", None)
        if handler is None:
            raise ValueError(f"unknown content part: {part['type']}")
        handler(part)

    def visit_text(self, part: dict) -> None:
        text = part.get("text") or ""
        self.text_chars += len(text)
        self.pieces.append(escape(text))

    def visit_image(self, part: dict) -> None:
        tiles = ceil((part.get("width") or 1) / 512) * ceil((part.get("height") or 1) / 512)
        self._attach(part, self.tile_tokens * tiles)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil(self.second_tokens * (part.get("seconds") or 0)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, self.page_tokens * (part.get("pages") or 0))

    def _attach(self, part: dict, tokens: int) -> None:
        number = len(self.attachments) + 1
        self.pieces.append(f"<{part['type']} {number}>")
        self.attachments.append({"number": number, "type": part["type"], "uri": part.get("uri"), "tokens": max(1, tokens)})


def format_turns(turns: DataFrame, *, role: str = "role", text: str = "text", parts: str | None = None,
                 learn_from: str = "assistant", keep: tuple[str, ...] = ("conv_id", "turn")) -> DataFrame:
    """Format every turn on its own; needs no shuffle, however long a conversation is.

    ``parts`` names a column of typed parts (an array with the fields of
    ``PART``); without it, the text column is the only part. The result has the ``keep`` columns and:
    ``formatted``, ``loss_start`` and ``loss_end`` (code points of
    ``formatted`` that count for the loss; both null unless the role is ``learn_from``),
    ``text_chars`` and ``attachments``. A null text, role or list of parts is
    empty. A part of unknown type raises an error.
    """
    content = F.to_json(quoted(parts)) if parts else F.to_json(F.array(F.struct(quoted(text).alias("text"))))

    @F.pandas_udf(FORMATTED)
    def apply(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, contents in batches:
            rows = []
            for name, listed in zip(roles, contents):
                visitor = PartVisitor()
                for part in json.loads(listed or "[]"):
                    visitor.visit(part or {})
                head, body = f"<turn {escape(name or '')}>", "".join(visitor.pieces)
                learned = (len(head), len(head) + len(body)) if name == learn_from else (None, None)
                rows.append((f"{head}{body}</turn>", *learned, visitor.text_chars, visitor.attachments))
            yield pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end", "text_chars", "attachments"]).astype(
                {"loss_start": "Int64", "loss_end": "Int64"})

    return turns.select(*map(quoted, keep), apply(quoted(role), content).alias("_f")).select(*map(quoted, keep), "_f.*")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments stay in the text."""
    role, body = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(body)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations and read them back: one row each, with digests of what was read.

    ``turns_sha256`` covers role, line break, text and line break of each turn
    in order; ``loss_chars`` and ``loss_sha256`` the text under the loss mask;
    ``formatted_chars`` is the length of the whole formatted conversation.
    Turns are ordered by number, role and text; repeated turns all count, and
    turns without a conversation id form one conversation of their own.

    Digests are updated turn by turn over sorted partitions, so no task holds
    a whole conversation, even where one has a large share of all turns.
    """
    kind = turns.schema["conv_id"].dataType

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, begun = None, False
        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(batch[c] for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if not begun or conv_id != current:
                    if begun:
                        done.append((current, n, everything.hexdigest(), learned, loss.hexdigest(), chars))
                    current, begun = conv_id, True
                    n, learned, chars, everything, loss = 0, 0, 0, sha256(), sha256()
                role, text = read_turn(formatted)
                n, chars = n + 1, chars + len(formatted)
                everything.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if not pd.isna(start):
                    under = unescape(formatted[int(start):int(end)])
                    learned += len(under)
                    loss.update(under.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=columns)
        if begun:
            yield pd.DataFrame([(current, n, everything.hexdigest(), learned, loss.hexdigest(), chars)], columns=columns)

    # ids travel as text: pandas would turn whole numbers into floats where some are null
    formatted = format_turns(turns).withColumn("conv_id", F.col("conv_id").cast("string"))
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInPandas(read_back, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
            .withColumn("conv_id", F.col("conv_id").cast(kind)))

