"""Batch inference with caller-supplied models.

``extract_receipts`` runs the caller's two stages over admitted messages with
``mapInPandas``: the model clients are built once per partition (the factory is
called on the executor), each message goes through stage 1 (extract) and stage 2
(enrich), and any exception becomes an error row instead of failing the task.
Outputs should be written out before use, since a recomputed model call may
answer differently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

REPLY_SCHEMA = "account_id bigint, message_id bigint, stage1 string, reply string, error string"

Model = Callable[[str], str]
Enricher = Callable[[str, str], str]


def extract_receipts(messages: DataFrame, make_models: Callable[[], tuple[Model, Enricher]]) -> DataFrame:
    """Stage-1 and stage-2 replies per message; failures carry the error text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extract, enrich = make_models()
        for batch in batches:
            out = {"account_id": [], "message_id": [], "stage1": [], "reply": [], "error": []}
            for acct, mid, text in zip(batch["account_id"], batch["id"], batch["received_text"]):
                stage1 = reply = error = None
                try:
                    stage1 = extract(text or "")
                    reply = enrich(text or "", stage1)
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                for k, v in zip(out, (acct, mid, stage1, reply, error)):
                    out[k].append(v)
            yield pd.DataFrame(out)

    return messages.select("account_id", "id", "received_text").mapInPandas(run, REPLY_SCHEMA)
