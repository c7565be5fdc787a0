"""Format conversations with any chat template and locate the spans to train on.

The template is an opaque function from turns to a string. It is applied to successively longer
prefixes of a conversation, and the text each call appends is that turn's span. If an output does
not start with the previous output, the template has rewritten history, for example by dropping
earlier reasoning or moving the system prompt.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tallyhouse.llm.batches import map_arrow_slices
from tallyhouse.llm.chat_template import Turn, render_instruct
from tallyhouse.llm.columns import named, sanitize_text
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.prefix_sums import with_prefix_sums
from tallyhouse.sources.workspace import working_table

Template = Callable[[Sequence[Turn]], str]

# Segments after the first use this many opening turns and this many preceding turns as context.
_CONTEXT_TURNS = 2
# Placeholder that locates a turn's text in the output. Templates are unlikely to alter digits.
_PROBE_TEXT = "7305182946031"
_BATCH_CHARACTERS = 2_000_000

_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "text_start": pa.int64(),
        "text_end": pa.int64(),
        "in_loss": pa.bool_(),
    }
)
_CHUNK_FIELDS = {
    "first_turn": pa.int64(),
    "text": pa.string(),
    "spans": pa.list_(_SPAN_TYPE),
    "rewrites_history": pa.bool_(),
    "is_whole": pa.bool_(),
}


@dataclass(frozen=True)
class ChatSettings:
    """Settings for the roles included in the loss, the segment size and the input columns."""

    loss_roles: tuple[str, ...] = ("assistant",)
    segment_turns: int = 64
    id_col: str = "conv_id"
    turn_col: str = "turn"
    role_col: str = "role"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.segment_turns % 2 or self.segment_turns < 4 * _CONTEXT_TURNS:
            raise ValueError(
                f"A segment is an even number of turns, from {4 * _CONTEXT_TURNS}"
            )


def format_conversations(
    conversations: DataFrame,
    template: Template = render_instruct,
    settings: ChatSettings = ChatSettings(),
) -> DataFrame:
    """Render conversations with a chat template and compute the span of each turn.

    Returns the id, ``first_turn``, ``text``, ``spans``, ``rewrites_history`` and ``is_whole``.
    Each turn has exactly one span in one row, holding the code point offsets of the turn and its
    text, and an ``in_loss`` flag. A conversation usually produces a single row. Conversations
    longer than ``segment_turns`` are split into segments so that no task holds all their turns;
    concatenate the texts in ``first_turn`` order to reassemble them. When the template rewrites
    history, a new flagged row starts from the rewritten text, so each turn is trained on as it
    would be generated. Such a row contains all earlier turns, so a conversation is not split if
    any of its segments has a rewrite.

    Null roles and texts are treated as empty. Turns are sorted by number (nulls last), then role
    and text; duplicate rows are kept. Rows with a null id form one conversation. Long texts are
    not split, extra columns are ignored, and empty input gives empty output. Text that the
    template withholds, as some do with a system prompt, gets an empty span. The job fails if that
    text is non-blank and in the loss, or if the template needs distant turns to render a long
    conversation.
    """
    id_type = to_arrow_type(conversations.schema[settings.id_col].dataType)
    schema = pa.schema({settings.id_col: id_type, **_CHUNK_FIELDS})
    render = partial(
        _render_batches, template=template, settings=settings, schema=schema
    )
    return (
        _segment_conversations(conversations, template, settings)
        .select("conversation.id", "segment", "is_cut", "turns")
        .mapInArrow(render, from_arrow_schema(schema))
    )


def render_turns_with_spans(
    template: Template, turns: Sequence[Turn], n_context: int, loss_roles: Sequence[str]
) -> list[dict]:
    """Incrementally render the turns after the first ``n_context`` into chunks with spans."""
    return list(_iter_rendered_chunks(template, turns, n_context, loss_roles))


def _iter_rendered_chunks(
    template: Template, turns: Sequence[Turn], n_context: int, loss_roles: Sequence[str]
) -> Iterator[dict]:
    """Yield chunks lazily, since each rewritten chunk repeats the conversation so far."""
    previous = template(turns[:n_context]) if n_context else ""
    chunk, chunk_offset = None, len(previous)
    for turn_index in range(n_context, len(turns)):
        role, text = turns[turn_index]
        current = template(turns[: turn_index + 1])
        probe_output = template([*turns[:turn_index], Turn(role, _PROBE_TEXT)])
        prefix, found, suffix = probe_output.rpartition(_PROBE_TEXT)
        if not (
            found
            and current.startswith(prefix)
            and current.endswith(suffix, len(prefix))
        ):
            if text.strip() and role in loss_roles:
                raise ValueError(
                    f"The template does not show the text of a turn by {role!r} once"
                )
            prefix, suffix = current, ""

        is_rewritten = not current.startswith(previous)
        start = (
            _common_prefix_length(previous, prefix) if is_rewritten else len(previous)
        )
        if is_rewritten and chunk:
            yield chunk
        if is_rewritten or not chunk:
            chunk_offset = 0 if is_rewritten else chunk_offset
            chunk = {
                "first_turn": turn_index,
                "spans": [],
                "rewrites_history": is_rewritten,
            }
        bounds = (start, len(current), len(prefix), len(current) - len(suffix))
        chunk["spans"].append(
            (role, *(pos - chunk_offset for pos in bounds), role in loss_roles)
        )
        chunk["text"], previous = current[chunk_offset:], current
    if chunk:
        yield chunk


def _segment_conversations(
    conversations: DataFrame, template: Template, settings: ChatSettings
) -> DataFrame:
    """Return one row per segment. After the first segment, ``turns`` starts with context turns."""
    turn_number = named(settings.turn_col)
    segment_size = settings.segment_turns
    turns = conversations.select(
        F.struct(named(settings.id_col).alias("id")).alias("conversation"),
        F.struct(
            turn_number.isNull().alias("unnumbered"),
            turn_number.alias("number"),
            sanitize_text(settings.role_col).alias("role"),
            sanitize_text(settings.text_col).alias("text"),
        ).alias("turn"),
    )
    long_conversations = working_table(
        turns.groupBy("conversation").count().where(F.col("count") > segment_size),
        "long-conversations",
    )
    if long_conversations.isEmpty():
        return _build_single_segments(turns)

    def detect_rewrites(segments: pa.Array) -> pa.Array:
        flags = [
            _has_history_rewrite(template, _as_turns(segment.as_py()))
            for segment in segments
        ]
        return pa.array(flags, pa.bool_())

    segments = working_table(
        _split_into_segments(
            join_lookup(turns, long_conversations, ["conversation"]), segment_size
        ),
        "segments",
    )
    rewritten = segments.where(
        map_arrow_slices(F.col("turns"), lambda: detect_rewrites, "boolean")
    )
    split_conversations = working_table(
        long_conversations.join(
            rewritten.select("conversation").distinct(), "conversation", "left_anti"
        ),
        "cut-conversations",
    )
    unsplit = _build_single_segments(
        join_lookup(turns, split_conversations, ["conversation"], "left_anti")
    )
    return unsplit.unionByName(
        join_lookup(segments, split_conversations, ["conversation"], "left_semi")
    )


def _build_single_segments(turns: DataFrame) -> DataFrame:
    return _collect_segment_turns(
        turns.withColumn("segment", F.lit(0).cast("bigint")), is_cut=False
    )


def _split_into_segments(turns: DataFrame, segment_size: int) -> DataFrame:
    indexed = with_prefix_sums(
        turns, F.col("conversation"), [F.col("turn")], place=F.lit(1)
    )
    turn_index = F.col("place")
    base_segment = F.floor(turn_index / segment_size)
    last_segment = F.floor((F.col("count") - 1) / segment_size)
    overlap_segment = F.least(
        last_segment, F.floor((turn_index + _CONTEXT_TURNS) / segment_size)
    )
    segment = F.explode(
        F.sequence(
            base_segment,
            F.when(turn_index < _CONTEXT_TURNS, last_segment).otherwise(
                overlap_segment
            ),
        )
    )
    return _collect_segment_turns(
        indexed.select("conversation", "turn", segment.alias("segment")), is_cut=True
    )


def _collect_segment_turns(turns: DataFrame, is_cut: bool) -> DataFrame:
    return (
        turns.repartition("conversation", "segment")
        .groupBy("conversation", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("is_cut", F.lit(is_cut))
    )


def _as_turns(rows: list[dict]) -> list[Turn]:
    return [Turn(row["role"], row["text"]) for row in rows]


def _render_batches(
    batches: Iterator[pa.RecordBatch],
    template: Template,
    settings: ChatSettings,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    rows, estimated_size = [], 0
    for segment in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        turns = _as_turns(segment["turns"])
        n_context = 2 * _CONTEXT_TURNS if segment["segment"] else 0
        if n_context:
            _validate_bounded_context(template, turns)
        for chunk in _iter_rendered_chunks(
            template, turns, n_context, settings.loss_roles
        ):
            chunk["is_whole"] = (
                len(chunk["spans"]) == len(turns) and not segment["is_cut"]
            )
            chunk["first_turn"] += (
                segment["segment"] * settings.segment_turns - n_context
            )
            rows.append({settings.id_col: segment["id"], **chunk})
            estimated_size += len(chunk["text"]) + 100 * len(chunk["spans"])
            if estimated_size >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, estimated_size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _has_history_rewrite(template: Template, turns: Sequence[Turn]) -> bool:
    """Return whether any turn in a segment changes how the earlier turns are rendered."""
    texts = (template(turns[: turn_index + 1]) for turn_index in range(len(turns)))
    is_append_only = all(
        current.startswith(previous) for previous, current in pairwise(texts)
    )
    return not is_append_only or any(
        chunk["rewrites_history"] for chunk in _render_context_variants(template, turns)
    )


def _validate_bounded_context(template: Template, turns: Sequence[Turn]) -> None:
    """Raise if rendering depends on context length, as segments would not concatenate correctly."""
    if len({chunk["text"] for chunk in _render_context_variants(template, turns)}) > 1:
        raise ValueError("The template depends on distant turns: raise segment_turns")


def _render_context_variants(
    template: Template, turns: Sequence[Turn]
) -> Iterator[dict]:
    """Render a segment's first non-context turn with its normal context and with a longer one."""
    opening = turns[:_CONTEXT_TURNS]
    recent = turns[_CONTEXT_TURNS : 2 * _CONTEXT_TURNS + 1]
    for variant in ([*opening, *recent], [*opening, *turns[-_CONTEXT_TURNS:], *recent]):
        yield from _iter_rendered_chunks(template, variant, len(variant) - 1, ())


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low
