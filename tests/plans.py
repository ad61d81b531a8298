"""Physical plans as text, through the public EXPLAIN statement."""

from __future__ import annotations

import uuid


def plan_text(df) -> str:
    view = f"plan_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]
