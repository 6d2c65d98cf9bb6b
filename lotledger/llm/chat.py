"""Format multimodal chats (text, image, audio and document parts) for training.

A turn renders as ``<|role|>user<|content|>Look: <|image|></s>``. Each attachment is replaced by a
placeholder and recorded with its URI and expanded token count. Control strings in roles and text
are reversibly escaped, so input text cannot inject a turn or a placeholder.
"""

import re
from collections.abc import Iterator
from itertools import islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from lotledger.llm.batches import batch_udf, flatten_bytes
from lotledger.llm.chat_parts import (
    CONTENT,
    END,
    ROLE,
    Flattener,
    TokenRates,
    escape,
    parse_part,
    unescape,
)
from lotledger.llm.frames import text_or_empty, with_struct_fields
from lotledger.llm.tokenizer import ID_BYTES, BatchTokenizer, broadcast_tokenizer

_MARKERS_PER_TURN = 3
_TURN = re.compile("(.*?)".join(map(re.escape, (ROLE, CONTENT, END))), re.DOTALL)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_ATTACHMENT_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("kind", pa.string()),
        ("uri", pa.string()),
        ("n_tokens", pa.int64()),
    ]
)
_RENDERED_TURN_TYPE = pa.struct(
    [
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(_SPAN_TYPE)),
        ("attachments", pa.list_(_ATTACHMENT_TYPE)),
        ("n_tokens", pa.int64()),
    ]
)


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return array(struct(lit("text").alias("type"), text_or_empty(text).alias("text")))


def render_turns(
    turns_df: DataFrame, tokenizer_path: str, rates: TokenRates = TokenRates()
) -> DataFrame:
    """Render each row's ``role`` and ``parts`` into a ``formatted`` turn, without a shuffle.

    A part is a struct of ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds``
    and ``pages``. ``loss_spans`` covers assistant text and ``attachments`` lists the placeholders
    in order; both use code point offsets. ``n_tokens`` is the length after placeholder expansion,
    counting each marker as one token.

    A NULL role, text, part or parts list is treated as empty. All rows are preserved, including
    duplicates. Existing columns with an output column's name are overwritten. Text is not truncated.
    """
    tokenizer_bc = broadcast_tokenizer(turns_df.sparkSession, tokenizer_path)

    def init_task():
        tokenizer = BatchTokenizer(tokenizer_bc.value)

        def render_batch(parts: pa.Array, roles: pa.Array) -> pa.Array:
            rendered = [
                _render_turn(*turn, rates)
                for turn in zip(roles.to_pylist(), parts.to_pylist())
            ]
            texts = pa.array(
                [text for _, texts in rendered for text in texts], pa.string()
            )
            token_counts = iter(
                np.diff(flatten_bytes(tokenizer.encode(texts))[1]) // ID_BYTES
            )
            for turn, texts in rendered:
                turn["n_tokens"] += sum(islice(token_counts, len(texts)))
            return pa.array([turn for turn, _ in rendered], _RENDERED_TURN_TYPE)

        return render_batch

    return with_struct_fields(
        turns_df,
        batch_udf(init_task, _RENDERED_TURN_TYPE)("parts", text_or_empty("role")),
    )


def assemble_conversations(rendered_df: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Concatenate rendered turns per ``conv_id`` in ``turn`` order, shifting their offsets.

    Conversations longer than ``max_turns`` are split across tasks into multiple rows, sequenced by
    (``segment``, ``piece``). NULL turn numbers sort last in the first segment, and ties are broken
    by role and text. Rows with a NULL ``conv_id`` form one conversation. Empty input gives no rows.
    """
    segment = expr(f"greatest(bigint(turn), 0) DIV {max_turns}").alias("segment")
    turns_df = rendered_df.select(
        "conv_id", segment, "turn", "role", *_RENDERED_TURN_TYPE.names
    )
    sort_keys = [asc_nulls_last("turn"), asc_nulls_last("role"), "formatted"]
    position = (
        row_number().over(Window.partitionBy("conv_id", "segment").orderBy(*sort_keys))
        - 1
    )
    group_keys = ["conv_id", "segment", "piece"]
    length = F.length("formatted")
    turn_offset = (
        F.sum(length).over(Window.partitionBy(*group_keys).orderBy("place")) - length
    )

    def shift_offsets(name: str) -> Column:
        return transform(name, lambda x: x.withField("start", x["start"] + col("base")))

    return (
        turns_df.withColumn("place", position)
        .withColumn("piece", expr(f"place DIV {max_turns}"))
        .withColumn("base", turn_offset)
        .withColumns(
            {name: shift_offsets(name) for name in ("loss_spans", "attachments")}
        )
        .groupBy(*group_keys)
        .agg(
            sort_array(
                collect_list(struct("place", *_RENDERED_TURN_TYPE.names[:3]))
            ).alias("turns"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select(
            *group_keys,
            concat_ws("", "turns.formatted").alias("formatted"),
            flatten("turns.loss_spans").alias("loss_spans"),
            flatten("turns.attachments").alias("attachments"),
            "n_tokens",
        )
    )


def format_chats(
    turns_df: DataFrame,
    tokenizer_path: str,
    rates: TokenRates = TokenRates(),
    max_turns: int = 1024,
) -> DataFrame:
    """Apply :func:`render_turns` followed by :func:`assemble_conversations`."""
    return assemble_conversations(
        render_turns(turns_df, tokenizer_path, rates), max_turns
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn of a formatted chat, leaving placeholders in the text."""
    for turn in _TURN.finditer(formatted):
        yield unescape(turn[1]), unescape(turn[2])


def _render_turn(
    role: str, parts: list | None, rates: TokenRates
) -> tuple[dict, list[str]]:
    """Return a rendered turn and the texts whose token counts must be added to ``n_tokens``."""
    flattener = Flattener(rates)
    for part in filter(None, parts or ()):
        parse_part(part).accept(flattener)
    runs = [escape("".join(run)) for run in flattener.runs]
    fragments = [ROLE, escape(role), CONTENT]
    offset, spans = sum(map(len, fragments)), []
    for run, attachment in zip_longest(runs, flattener.attachments):
        if run and role == "assistant":
            spans.append({"start": offset, "length": len(run)})
        placeholder = ""
        if attachment:
            attachment["start"] = offset + len(run)
            placeholder = f"<|{attachment['kind']}|>"
        fragments += [run, placeholder]
        offset += len(run) + len(placeholder)
    turn = {
        "formatted": "".join([*fragments, END]),
        "loss_spans": spans,
        "attachments": flattener.attachments,
        "n_tokens": _MARKERS_PER_TURN
        + sum(item["n_tokens"] for item in flattener.attachments),
    }
    return turn, [escape(role), *runs]
