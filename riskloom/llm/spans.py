"""Replace text spans flagged by an operator."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.batches import map_chunks, sanitize_text


def replace_spans(spans: Column, template: str) -> Column:
    """Return the ``text`` column with each span in ``spans`` replaced by ``template``.

    Spans are structs sorted by ``start``, with an exclusive ``end``; both are code point offsets.
    The template can reference span fields as ``{field}``. Overlapping spans are merged into one
    replacement. Text without spans, including null text, is returned unchanged.
    """

    def rewrite(text: str, text_spans: list[dict] | None) -> str:
        parts, cursor = [], 0
        for span in text_spans or []:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], template.format_map(span)]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def rewrite_chunk(chunk: pa.RecordBatch) -> dict:
        texts = map(rewrite, chunk["text"].to_pylist(), chunk["spans"].to_pylist())
        return {"text": pa.array(texts, pa.string())}

    has_spans = F.size(spans) > 0
    input_text = F.when(has_spans, sanitize_text()).otherwise("").alias("text")
    rewritten = map_chunks(
        rewrite_chunk, "text string", input_text, spans.alias("spans")
    )
    return F.when(has_spans, rewritten["text"]).otherwise(F.col("text"))
