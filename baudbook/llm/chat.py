"""Formatting conversations of typed content parts for training, with built-in functions only.

A message is a list of parts. A visitor per type turns a part into text, which is escaped, or into
a placeholder, whose attachment is recorded with the number of tokens that it will expand to.
"""

import itertools
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.operators.joins import join_lookup
from baudbook.storage.scratch import materialize

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

_PART_SEPARATOR = "\n"


@dataclass(frozen=True)
class Attachment:
    """How a type of part is shown in the text, and how many tokens a part of it expands to."""

    placeholder: str
    tokens: Callable[[Column], Column]


def _count_patches(pixels: Column) -> Column:
    return F.ceil(F.greatest(pixels, F.lit(1)) / 28)


# An image takes a token per 28 by 28 pixels, sound 25 a second, and a document 256 a page.
ATTACHMENTS = {
    "image": Attachment(
        "<|image|>",
        lambda part: _count_patches(part.width) * _count_patches(part.height),
    ),
    "audio": Attachment("<|audio|>", lambda part: F.ceil(part.seconds * 25)),
    "document": Attachment(
        "<|document|>", lambda part: part.pages.cast("bigint") * 256
    ),
}


@dataclass(frozen=True)
class ChatTemplate:
    """`begin`, and for each turn `turn_start`, the role, `role_end`, the content and `turn_end`.

    Inside roles and texts, each of these strings, of the placeholders and of `reserved` gets a
    backslash after its first character, or one more if it has some there already. So the markers
    never come from the data, and other text is left as it is.
    """

    begin: str = "<s>"
    turn_start: str = "<|turn|>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    attachments: Mapping[str, Attachment] = field(default_factory=ATTACHMENTS.copy)
    other_placeholder: str = "<|file|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    trained_role: str = "assistant"
    trains_turn_end: bool = False

    @property
    def control_strings(self) -> list[str]:
        """All strings that a tokenizer may take for special tokens."""
        markers = [self.begin, self.turn_start, self.role_end, self.turn_end]
        placeholders = [kind.placeholder for kind in self.attachments.values()]
        return sorted(
            {*markers, *placeholders, self.other_placeholder, *self.reserved} - {""}
        )

    def escape(self, text: Column) -> Column:
        """Break up the control strings in a text; null counts as empty."""
        return F.regexp_replace(F.coalesce(text, F.lit("")), self._opener("*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, self._opener("+") + r"\\", "$1")

    def _opener(self, backslashes: str) -> str:
        """Match the first character of a control string that has backslashes after it."""
        choices = []
        for first, strings in itertools.groupby(
            self.control_strings, lambda string: string[0]
        ):
            rests = "|".join(re.escape(string[1:]) for string in strings)
            choices.append(rf"{re.escape(first)}(?=\\{backslashes}(?:{rests}))")
        return f"({'|'.join(choices)})"


def as_text_messages(turns: DataFrame) -> DataFrame:
    """Turn rows (`conv_id`, `turn`, `role`, `text`) into messages with one text part."""
    part = F.struct(F.lit("text"), "text", *[F.lit(None)] * 5).cast(PART_SCHEMA)
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Format messages (`conv_id`, `turn`, `role`, `parts` of type `PART`) as training examples.

    A row has `conv_id`, `segment`, `n_segments`, the `formatted` text, the `loss_spans` of the
    trained role's texts, the `attachments` in order, and the sum of their `attachment_tokens`.
    Positions count code points from 0. A segment holds `segment_turns` turn numbers, so an endless
    conversation becomes many rows and is shared among tasks.

    Messages are ordered by turn, null first, then by role and content; repeated ones are all kept.
    Null roles, texts and part lists count as empty, and null parts are skipped. A part without a
    type is text, and an attachment of unknown type or size counts one token. Messages without
    `conv_id` form one conversation. Further columns are ignored.
    """
    segment = F.expr(f"greatest(turn, 0) DIV {segment_turns}")
    turns = messages.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_compact(F.coalesce("parts", F.array())).alias("parts"),
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    content = F.array_join("pieces.text", _PART_SEPARATOR)
    in_order = Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "parts")
    earlier = F.sum(F.length("text")).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    located = (
        turns.repartition("conv_id", "segment")
        .withColumn(
            "pieces", F.transform("parts", lambda part: _render_part(part, template))
        )
        .withColumn("header", header)
        .withColumn("text", F.concat("header", content, F.lit(template.turn_end)))
        .withColumn("start", F.coalesce(earlier, F.lit(0)) + len(template.begin))
        .withColumn("pieces", _with_start_offsets(F.col("start") + F.length("header")))
    )
    turn = F.struct(
        "start",
        "text",
        _loss_spans(template).alias("loss_spans"),
        _attachments().alias("attachments"),
    )
    tokens = F.aggregate(
        "attachments.tokens", F.lit(0).cast("bigint"), lambda a, b: F.try_add(a, b)
    )
    examples = (
        located.groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            F.concat(F.lit(template.begin), F.array_join("turns.text", "")).alias(
                "formatted"
            ),
            F.flatten("turns.loss_spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
        .withColumn("attachment_tokens", tokens)
    )
    return _with_segment_counts(examples, turns)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Read the turns (`role`, `text`) back from a formatted text. Placeholders stay in the text."""
    start, says, end = map(
        re.escape, (template.turn_start, template.role_end, template.turn_end)
    )

    def split(turn: Column) -> Column:
        halves = F.split(turn, says, 2)
        return F.struct(
            template.unescape(halves[0]).alias("role"),
            template.unescape(halves[1]).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){start}(.*?){end}"), 1), split
    )


def digest_chats(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read `format_chats` back and digest each conversation, to prove that nothing was changed.

    `turns_sha256` covers role, line feed, text and line feed of all `n_turns`. `loss_sha256` covers
    the `loss_chars` of unescaped text under the loss mask. SHA-256 cannot be taken in parts, so the
    segments of a long conversation meet in one task here; other rows are not shuffled.
    """

    def text_under(span: Column) -> Column:
        return template.unescape(
            F.substr("formatted", span.start + 1, span.end - span.start)
        )

    masked = F.transform("loss_spans", text_under)
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    read_back = examples.withColumn(
        "turns", parse_turns(F.col("formatted"), template)
    ).select(
        "conv_id",
        "n_segments",
        F.struct(
            "segment",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.array_join(lines, "").alias("transcript"),
            F.array_join(masked, "").alias("loss"),
            F.length("formatted").cast("bigint").alias("chars"),
        ).alias("segment"),
    )
    whole = read_back.filter("n_segments = 1").select(
        "conv_id", F.array("segment").alias("segments")
    )
    gathered = (
        read_back.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("segment")))
    )
    return whole.union(gathered).selectExpr(
        "conv_id",
        "aggregate(segments.n_turns, 0L, (a, b) -> a + b) AS n_turns",
        "sha2(array_join(segments.transcript, ''), 256) AS turns_sha256",
        "bigint(length(array_join(segments.loss, ''))) AS loss_chars",
        "sha2(array_join(segments.loss, ''), 256) AS loss_sha256",
        "aggregate(segments.chars, 0L, (a, b) -> a + b) AS formatted_chars",
    )


def _render_part(part: Column, template: ChatTemplate) -> Column:
    """Return a part's `text` in the output, and its `attachment` unless it is text."""

    def attached(placeholder: str, tokens: Column) -> Column:
        reference = F.struct(
            part.type.alias("type"),
            part.uri.alias("uri"),
            F.greatest(tokens.cast("bigint"), F.lit(1)).alias("tokens"),
        )
        return F.struct(F.lit(placeholder).alias("text"), reference.alias("attachment"))

    as_text = F.struct(
        template.escape(part.text).alias("text"), F.lit(None).alias("attachment")
    )
    piece = F.when(part.type.isNull() | (part.type == "text"), as_text)
    for name, kind in template.attachments.items():
        piece = piece.when(
            part.type == name, attached(kind.placeholder, kind.tokens(part))
        )
    return piece.otherwise(attached(template.other_placeholder, F.lit(1)))


def _with_start_offsets(first: Column) -> Column:
    def add_next(starts: Column, piece: Column) -> Column:
        step = F.length(piece.text) + len(_PART_SEPARATOR)
        return F.array_append(starts, F.element_at(starts, -1) + step)

    return F.aggregate(
        "pieces",
        F.array(first).cast("array<bigint>"),
        add_next,
        lambda starts: F.transform(
            "pieces", lambda piece, n: piece.withField("start", starts[n])
        ),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def span(start: Column, length: Column | int) -> Column:
        return F.struct(start.alias("start"), (start + length).alias("end"))

    texts = F.filter(
        "pieces", lambda piece: piece.attachment.isNull() & (piece.text != "")
    )
    spans = F.transform(texts, lambda piece: span(piece.start, F.length(piece.text)))
    if template.trains_turn_end:
        marker = len(template.turn_end)
        spans = F.array_append(
            spans, span(F.col("start") + F.length("text") - marker, marker)
        )
    return F.when(F.col("role") == template.trained_role, spans).otherwise(F.array())


def _attachments() -> Column:
    def located(piece: Column) -> Column:
        return piece.attachment.withField("turn", F.col("turn")).withField(
            "start", piece.start
        )

    return F.transform(
        F.filter("pieces", lambda piece: piece.attachment.isNotNull()), located
    )


def _with_segment_counts(examples: DataFrame, turns: DataFrame) -> DataFrame:
    # Wrapped in a struct, a null id joins like any other.
    conversation = F.struct("conv_id").alias("conversation")
    counts = turns.groupBy(conversation).agg(
        F.count_distinct("segment").alias("n_segments")
    )
    several = materialize(counts.filter("n_segments > 1"))
    joined = join_lookup(
        examples.select("*", conversation), several, ["conversation"], "left"
    )
    return joined.fillna({"n_segments": 1}).drop("conversation")
