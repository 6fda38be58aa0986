"""Format conversations for training, using only built-in Spark functions.

A turn is a list of typed parts. A visitor renders each part as an output fragment: text is emitted with
control strings escaped, while images, audio and documents become placeholders with a known token
count. The loss mask and attachment list reference the output by offset.

    <s>[ROLE]user[/ROLE]<|image|>
    What is this?</s><s>[ROLE]assistant[/ROLE]A tram.</s>
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from linepulse.llm.columns import let, null_to_empty, make_struct, total
from linepulse.operators.joins import lookup_join, with_group_totals
from linepulse.operators.ranking import with_position
from linepulse.session import materialize

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
TURNS_PER_SEGMENT = 256

_ATTACHMENT_SCHEMA = "struct<type string, uri string, tokens long>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat control strings. Each must start with `<` or `[` and contain no other `<` or `[`, backslash or newline.

    Attributes:
        placeholder: format string for an attachment placeholder, filled in with the attachment type.
        reserved: strings that the template never emits, but that are still escaped to prevent injection.
    """

    turn_start: str = "<s>"
    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    placeholder: str = "<|{}|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self) -> None:
        if invalid := [
            control
            for control in self.controls
            if not re.fullmatch(r"[<\[][^<\[\\\n]+", control)
        ]:
            raise ValueError(
                f"these control strings could not be escaped reversibly: {invalid}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        placeholders = map(
            self.placeholder.format, ("image", "audio", "document", "attachment")
        )
        return (
            self.turn_start,
            self.role_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escaped(self, text: Column) -> Column:
        """Insert a backslash after the first character of every control string, including already escaped ones."""
        return regexp_replace(text, rf"[<\[](?={self._rest_of_control})", r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, rf"([<\[])\\(?={self._rest_of_control})", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted output into each turn's `role` and `text`. Placeholders remain in the text."""

        def parse_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.turn_start + self.role_start) + 1))
            return make_struct(
                role=self.unescaped(role), text=self.unescaped(fields[1])
            )

        turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(
            turns, lambda turn: let(split(turn, re.escape(self.role_end)), parse_turn)
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the text in `loss_spans`, unescape it and concatenate it without separators."""
        span_texts = transform(
            loss_spans,
            lambda span: substr(formatted, span.start + 1, span.end - span.start),
        )
        return array_join(transform(span_texts, self.unescaped), "")

    @property
    def _rest_of_control(self) -> str:
        return (
            rf"\\*+(?:{'|'.join(re.escape(control[1:]) for control in self.controls)})"
        )


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as an output fragment. Override a method to match another model's token counting.

    A missing, negative or non-finite size defaults to the minimum: one tile, token or page.
    """

    template: ChatTemplate = ChatTemplate()
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column, trained: Column) -> Column:
        """Dispatch on part type. Null or untyped parts are text, and unknown types become one-token attachments."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part, trained))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self._placeholder("attachment", part, lit(1)))
        )

    def visit_text(self, part: Column, trained: Column) -> Column:
        return _make_fragment(
            self.template.escaped(null_to_empty(part["text"])), trained=trained
        )

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _positive_count_or_one(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return self._placeholder(
            "image", part, tiles_x * tiles_y * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio",
            part,
            _positive_count_or_one(part["seconds"] * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            "document",
            part,
            _positive_count_or_one(part["pages"]) * self.tokens_per_page,
        )

    def _placeholder(self, name: str, part: Column, tokens: Column) -> Column:
        return _make_fragment(
            self.template.placeholder.format(name),
            attachment=struct(part["type"], part["uri"], tokens),
        )


DEFAULT_VISITOR = PartVisitor()


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's plain `text` in a single text part."""
    part = struct(lit("text"), "text", *[lit(None)] * 5)
    return turns.withColumn("parts", array(part.cast(PART_SCHEMA)))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = DEFAULT_VISITOR,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_SCHEMA`). Parts are newline-separated.

    Each conversation produces one row with `segment` 0. One with more than `turns_per_segment` turns is split into
    segments so that no task has to hold all of it; concatenate them in order for the full text. Each row also has:

    * `n_turns` and the `formatted` text.
    * `loss_spans`: the `start` and exclusive `end`, in code points, of each text part of `trained_role`.
    * `attachments`: the `type`, `uri`, `tokens` and `start` of each placeholder. `attachment_tokens` is the token total.

    Null roles, texts and part lists are treated as empty. Null ids form one conversation. Null turn numbers sort
    last. Ties are broken by role and parts, and duplicate rows are kept as separate turns. Other columns are ignored.
    """
    template = visitor.template

    def render_turn(turn: Column) -> Column:
        role = template.escaped(null_to_empty(turn.role))
        header = concat(
            lit(template.turn_start + template.role_start), role, lit(template.role_end)
        )

        def render_part(part: Column, index: Column) -> Column:
            separator = _make_fragment(when(index > 0, "\n").otherwise(""))
            return array(
                separator, visitor.visit(part, turn.role.eqNullSafe(trained_role))
            )

        body = flatten(transform(coalesce(turn.parts, array()), render_part))
        return concat(
            array(_make_fragment(header)),
            body,
            array(_make_fragment(template.turn_end)),
        )

    segmented_df = _with_segments(
        turns.select("conv_id", "turn", "role", "parts"), turns_per_segment
    )
    grouped_df = segmented_df.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(_turn_order())).alias("turns")
    )
    output = let(flatten(transform("turns", render_turn)), _assemble_fragments)
    formatted_df = grouped_df.select(
        "conv_id", "segment", size("turns").alias("n_turns"), output.alias("output")
    )
    return formatted_df.select("conv_id", "segment", "n_turns", "output.*")


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_VISITOR.template
) -> DataFrame:
    """Parse formatted output and compute per-conversation counts and checksums to reconcile against the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the
    text in the loss spans. SHA-256 cannot be merged from partial results, so unlike formatting, this audit
    requires each conversation to fit in one row.
    """
    turns = template.read_turns(col("formatted"))
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    loss_text = template.read_masked(col("formatted"), col("loss_spans"))
    parsed_segment = struct("segment", lines.alias("lines"), loss_text.alias("masked"))
    conversations = (
        formatted_df.select(
            "conv_id",
            parsed_segment.alias("segment"),
            length("formatted").alias("length"),
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("segment")).alias("segments"),
            F.sum("length").alias("formatted_chars"),
        )
    )
    all_lines = flatten("segments.lines")
    all_loss_text = array_join("segments.masked", "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(all_loss_text).cast("long").alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_order() -> Column:
    return struct(isnull("turn"), "turn", "role", "parts")


def _with_segments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Add each turn's `segment`. Only turns in oversized conversations are numbered, using a distributed sort."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.withColumn("conversation", struct("conv_id"))
    turn_counts = keyed_df.groupBy("conversation").agg(count("*").alias("size"))
    oversized_df = materialize(turn_counts.filter(col("size") > turns_per_segment))
    if oversized_df.isEmpty():
        return turns.withColumn("segment", lit(0).cast("long"))

    joined_df = lookup_join(keyed_df, oversized_df, ["conversation"], spread_by="turn")
    turns_with_id = materialize(
        joined_df.filter("size IS NOT NULL").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    numbered_df = with_position(
        turns_with_id, "place", ["conv_id", _turn_order(), "copy"]
    )
    turns_with_offset = with_group_totals(
        numbered_df, ["conversation"], spread_by="place", first_place="min(place)"
    )
    segmented_df = turns_with_offset.selectExpr(
        *turns.columns, f"(place - first_place) DIV {turns_per_segment} AS segment"
    )
    return segmented_df.union(
        joined_df.filter("size IS NULL").select(*turns.columns, lit(0))
    )


def _make_fragment(
    text: Column | str, trained: Column | bool = False, attachment: Column | None = None
) -> Column:
    return make_struct(
        text=lit(text),
        trained=lit(trained),
        attachment=lit(attachment).cast(_ATTACHMENT_SCHEMA),
    )


def _positive_count_or_one(value: Column) -> Column:
    return when(value.between(1, 2**31), ceil(value)).otherwise(1)


def _assemble_fragments(pieces: Column) -> Column:
    def append_offset(offsets: Column, fragment: Column) -> Column:
        return concat(
            offsets, array(element_at(offsets, -1) + length(fragment["text"]))
        )

    def build_spans(offsets: Column) -> Column:
        return transform(
            pieces,
            lambda fragment, i: make_struct(
                piece=fragment, start=offsets[i], end=offsets[i + 1]
            ),
        )

    def build_output(spans: Column) -> Column:
        loss_spans = F.filter(spans, lambda span: span.piece.trained)
        attachment_spans = F.filter(
            spans, lambda span: span.piece.attachment.isNotNull()
        )
        return make_struct(
            formatted=array_join(pieces["text"], ""),
            loss_spans=transform(loss_spans, lambda span: span.dropFields("piece")),
            attachments=transform(
                attachment_spans,
                lambda span: span.piece.attachment.withField("start", span.start),
            ),
            attachment_tokens=total(attachment_spans.piece.attachment.tokens),
        )

    return let(
        let(aggregate(pieces, array(lit(0)), append_offset), build_spans), build_output
    )
