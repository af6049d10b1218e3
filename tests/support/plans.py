import contextlib
import io

DISABLE_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df, mode="simple") -> str:
    """Return the physical plan, or the final adaptive plan if ``df`` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_row_counts(df, column: str) -> list[int]:
    """Return the row count written by each shuffle containing ``column``. Collect ``df`` first."""
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return row_counts
