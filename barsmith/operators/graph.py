"""Reply-tree depth by pointer jumping.

Each comment points at its parent comment with a distance of 1.  Every
round replaces a pointer by its target's pointer and adds the distances, so
a chain of length d resolves in about log2(d) rounds, each one join.  The
state is checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import checkpointed


def reply_depth(comments: DataFrame, id_col: str = "comment_id", parent_col: str = "parent_id",
                post_prefix: str = "t3_", comment_prefix: str = "t1_") -> DataFrame:
    """``(id, depth)``: 1 under a post, else 1 + the parent comment's depth.

    A parent missing from the table (or a cycle) gives null depth to the
    comment and all its descendants.
    """
    parent = F.col(parent_col)
    state = comments.select(
        F.col(id_col).alias("id"),
        F.when(parent.startswith(comment_prefix), F.expr(f"substr({parent_col}, {len(comment_prefix) + 1})"))
        .alias("anc"),
        F.lit(1).alias("acc"),
        (~F.coalesce(parent.startswith(post_prefix) | parent.startswith(comment_prefix), F.lit(False))).alias("dead"),
    )
    state = checkpointed(state)
    moving_before = None
    while True:
        # every round ends the longest chains' nearer half; when none ends, the rest lead into cycles
        moving_now = state.where(F.col("anc").isNotNull() & ~F.col("dead")).count()
        if moving_now in (0, moving_before):
            break
        moving_before = moving_now
        target = state.select(F.col("id").alias("anc"), F.col("anc").alias("t_anc"), F.col("acc").alias("t_acc"),
                              F.col("dead").alias("t_dead"))
        j = state.join(target, "anc", "left")
        moving = F.col("anc").isNotNull() & ~F.col("dead")
        found = F.col("t_acc").isNotNull()
        state = j.select(
            "id",
            F.when(moving & found, F.col("t_anc")).when(moving, F.lit(None)).otherwise(F.col("anc")).alias("anc"),
            F.when(moving & found, F.col("acc") + F.col("t_acc")).otherwise(F.col("acc")).alias("acc"),
            (F.col("dead") | (moving & ~found) | (moving & F.coalesce(F.col("t_dead"), F.lit(False)))).alias("dead"),
        )
        state = checkpointed(state)
    depth = F.when(~F.col("dead") & F.col("anc").isNull(), F.col("acc"))
    return state.select(F.col("id").alias(id_col), depth.cast("int").alias("depth"))
