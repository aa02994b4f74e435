"""Running SQL text under one role's permissions.

A statement is analysed before anything runs, in a session of its own that holds
the role's column-restricted views. It is accepted only if it is a query and every
relation that its analysed plan reads is one of these views, however the text
names it: through an alias, a subquery, a common table expression, a qualified
name or a computed identifier. This guards statements, not storage: whoever can
read the zones' files doesn't need SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Leaves that hold no stored rows: SELECT without FROM, VALUES, range() and references to expressions of the same statement.
_HARMLESS = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}
#: Functions that call any Java method; no role's statement needs them.
_REFLECTION = ("reflect", "java_method", "try_reflect")


def _items(sequence) -> Iterator:
    return (sequence.apply(i) for i in range(sequence.size()))


def _check_plan(plan, command, views: set[str]) -> None:
    """Raise ``PermissionError`` unless the plan and its subqueries read nothing but ``views``."""
    kind = plan.getClass().getSimpleName()
    if command.isInstance(plan):
        raise PermissionError("only queries are permitted")
    if kind == "View":
        name = plan.desc().identifier()
        if not plan.isTempView() or name.database().isDefined() or name.table() not in views:
            raise PermissionError(f"not granted: {name.unquotedString()}")
        return
    if plan.children().isEmpty() and kind not in _HARMLESS:
        raise PermissionError("the statement reads a table or file that is not granted")
    for part in (plan.children(), plan.subqueries()):
        for child in _items(part):
            _check_plan(child, command, views)


def permitted_query(spark: SparkSession, sql: str, views: dict[str, DataFrame]) -> DataFrame:
    """The result of a query that may read ``views`` and nothing else, not yet computed.

    Raises ``PermissionError`` for other tables, files and statements that are no
    queries, and Spark's ``AnalysisException`` for columns that no view has. The
    caller's own views and tables stay as they are.
    """
    own = spark.newSession()
    for setting, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(setting):
            own.conf.set(setting, value)
    own.conf.set("spark.sql.runSQLOnFiles", "false")
    jvm, session = spark._jvm, own._jsparkSession
    for name in _REFLECTION:
        session.sessionState().functionRegistry().dropFunction(jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name))
    for name, rows in views.items():
        plan = rows._jdf.queryExecution().analyzed()
        DataFrame(jvm.org.apache.spark.sql.classic.Dataset.ofRows(session, plan), own).createOrReplaceTempView(name)
    # Analysis resolves every name; commands are skipped, not run.
    skip = jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    try:
        plan = session.sessionState().executePlan(session.sessionState().sqlParser().parsePlan(sql), skip).analyzed()
    except AnalysisException as unresolved:
        if unresolved.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        raise PermissionError("not granted: no such view") from None
    _check_plan(plan, jvm.java.lang.Class.forName("org.apache.spark.sql.catalyst.plans.logical.Command"), set(views))
    return DataFrame(jvm.org.apache.spark.sql.classic.Dataset.ofRows(session, plan), own)
