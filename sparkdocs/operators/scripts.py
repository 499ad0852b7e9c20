"""Update documents with user-supplied scripts. Values and conditions in a script are Spark SQL::

    view_count *= 2; title = author || ': ' || upper(title)
    text += IF(view_count > 100, ' (popular)', ''); place.geo.lat = 59.9
    tags.add('urgent'); tags.remove('draft'); tags.clear()
    delete where ts < '2024-01-01'

Spark parses and evaluates the expressions. They may reference only the document's own fields and
allowlisted functions, so a script cannot access anything else. Scripts that differ only in their
literals share a *template* (the ``shape`` column) and are compiled once.
"""

import itertools
import re
from collections.abc import Iterator
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.operators.snapshots import (
    FULL_DOCUMENT_FIELDS,
    ApplyResult,
    merge,
    build_rejections,
    get_affected_documents,
)
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import top_rows
from sparkdocs.plans.scratch import materialize
from sparkdocs.session import configured
from sparkdocs.settings import MAX_GROUP_ROWS, PREDICATES_PER_SCAN
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

# The fields that a script can assign, and their types.
FIELDS = {
    **dict.fromkeys(
        ("author", "title", "text", "attrs", "parent_id", "routing", "place.city"),
        "string",
    ),
    **dict.fromkeys(("view_count", "ttl_ms"), "bigint"),
    **dict.fromkeys(("place.geo.lat", "place.geo.lon"), "double"),
    "ts": "timestamp_ntz",
    "tags": "array<string>",
}

# Allowlist of Spark SQL keywords and functions. None has side effects or raises an error on any input value.
ALLOWED_WORDS = frozenset(
    """and between case div else end false in is not null or then true when
    abs array array_append array_contains array_distinct array_except array_join array_remove array_size array_union
    ceil coalesce concat concat_ws contains endswith floor greatest if initcap least left length lower nullif
    replace right round sort_array startswith substr trim upper year""".split()
)

_LITERAL_PATTERN = r""""(?:[^"\\]|\\.)*+"|'[^']*'|(?<![\w.])[0-9]+(?:\.[0-9]+)?"""
_LITERAL_TYPES = {"''": "string", "0": "decimal(38, 0)", "0.0": "double"}

_TAG_UPDATE_TEMPLATES = {
    "add": "IF(array_contains(doc.tags, {0}), doc.tags, array_append(coalesce(doc.tags, array()), {0}))",
    "remove": "filter(doc.tags, tag -> NOT tag <=> {0})",
}

_STRUCT_FIELDS = {
    "doc": (*FULL_DOCUMENT_FIELDS, "doc_version", "deleted"),
    "doc.place": ("city", "geo"),
    "doc.place.geo": ("lat", "lon"),
}


def run_scripts(snapshot: DataFrame, changes: DataFrame) -> ApplyResult:
    """Apply scripted updates in ``seq`` order. Each increments its document's version by 1.

    A script is rejected atomically: as ``invalid`` if it fails to parse or a value cannot be cast to its
    field's type, and as ``missing`` if its document does not exist or was deleted by an earlier script.
    Compound assignments such as ``+=`` treat null as 0 or the empty string, and ``/=`` by zero is invalid.

    A script can read the previous script's writes, so scripts for one document must run sequentially.
    Each pass limits both the number of scripts per document and the number of distinct templates.
    """
    scripts = (
        changes.where("op = 'update' AND script IS NOT NULL")
        .select("seq", *ADDRESS_COLUMNS, "script")
        .distinct()
    )
    state = F.struct(
        *FULL_DOCUMENT_FIELDS, "doc_version", F.lit(False).alias("deleted")
    ).alias("doc")
    docs = materialize(
        get_affected_documents(snapshot, scripts).select(*ADDRESS_COLUMNS, state)
    )
    rejections = [
        build_rejections(
            join_skewed(scripts, docs, ADDRESS_COLUMNS, "left_anti"), F.lit("missing")
        )
    ]
    pending = materialize(
        join_skewed(scripts, docs, ADDRESS_COLUMNS, "left_semi").select(
            "seq", *ADDRESS_COLUMNS, *_split_script()
        )
    )
    completed = [docs.limit(0)]
    while not pending.isEmpty():
        # Disable ANSI mode so that an invalid cast or division returns null instead of failing the job.
        with configured(snapshot.sparkSession, {"spark.sql.ansi.enabled": False}):
            docs = _run_pass(docs.select(*ADDRESS_COLUMNS, "doc"), pending)
        rejections.append(
            build_rejections(
                docs.select(*ADDRESS_COLUMNS, F.inline("refused")), F.col("reason")
            )
        )
        remaining = join_skewed(pending, docs, ADDRESS_COLUMNS).where(
            "last_seq IS NULL OR seq > last_seq"
        )
        pending = materialize(remaining.select(*pending.columns))
        pending_keys = pending.select(*ADDRESS_COLUMNS).distinct()
        completed.append(
            docs.join(pending_keys, list(ADDRESS_COLUMNS), "left_anti").select(
                *ADDRESS_COLUMNS, "doc"
            )
        )
        docs = get_affected_documents(docs, pending_keys)
    assignments = {
        name: F.col(f"patch.doc.{name}")
        for name in (*FULL_DOCUMENT_FIELDS, "doc_version")
    }
    new_snapshot = merge(
        snapshot,
        reduce(DataFrame.union, completed),
        assignments,
        delete=F.col("patch.doc.deleted"),
    )
    return ApplyResult(new_snapshot, reduce(DataFrame.union, rejections))


def _split_script() -> list[Column]:
    """Split a script into its template (``shape``) and literals (``constants``).

    The template replaces each literal with the placeholder ``''``, ``0`` or ``0.0``.
    """

    def parse_literal(literal: Column) -> Column:
        json_value = F.when(
            literal.startswith('"'), F.try_parse_json(literal).cast("string")
        )
        return F.coalesce(
            json_value, F.regexp_replace(literal, r"""\A['"]|['"]\z""", "")
        )

    def append_placeholder(fragment: Column, literal: Column) -> Column:
        placeholder = (
            F.when(literal.rlike("\\A['\"]"), "''")
            .when(literal.contains("."), "0.0")
            .when(literal != "", "0")
        )
        return F.concat_ws("", fragment, placeholder)

    literals = F.regexp_extract_all("script", F.lit(_LITERAL_PATTERN), 0)
    template = F.array_join(
        F.zip_with(F.split("script", _LITERAL_PATTERN), literals, append_placeholder),
        "",
    )
    return [
        template.alias("shape"),
        F.transform(literals, parse_literal).alias("constants"),
    ]


def _run_pass(docs: DataFrame, pending: DataFrame) -> DataFrame:
    """Run each document's next scripts, stopping at the first whose template is deferred to a later pass."""
    spark = docs.sparkSession
    max_queue_size = (
        pending.groupBy(*ADDRESS_COLUMNS).count().agg(F.max("count")).first()[0]
    )
    batch = materialize(
        top_rows(
            pending,
            ADDRESS_COLUMNS,
            [],
            ["seq"],
            min(max_queue_size, MAX_GROUP_ROWS.of(spark)),
            rank="turn",
        )
    )
    ranked_templates = (
        batch.groupBy("shape").agg(F.min("turn").alias("turn")).orderBy("turn", "shape")
    )
    templates = [
        row.shape for row in ranked_templates.take(PREDICATES_PER_SCAN.of(spark))
    ]
    cases = [
        f"WHEN {n} THEN {script_sql}"
        for n, template in enumerate(templates, 1)
        if (script_sql := _compile_script(template, docs))
    ]
    template_id = F.array_position(F.lit(templates), F.col("shape")).alias("number")
    queues = batch.groupBy(*ADDRESS_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("seq", template_id, "constants"))).alias(
            "scripts"
        ),
        F.min(F.when(template_id == 0, F.col("turn") - 1)).alias("ready"),
    )
    runnable = queues.withColumn(
        "scripts", F.expr("slice(scripts, 1, coalesce(ready, size(scripts)))")
    )
    results = docs.join(runnable, list(ADDRESS_COLUMNS)).selectExpr(
        *ADDRESS_COLUMNS, "array_max(scripts.seq) AS last_seq", _build_fold_sql(cases)
    )
    return materialize(results).select(*ADDRESS_COLUMNS, "last_seq", "state.*")


def _build_fold_sql(cases: list[str]) -> str:
    return f"""aggregate(
        scripts,
        struct(doc, CAST(array() AS ARRAY<STRUCT<seq: BIGINT, reason: STRING>>) AS refused),
        (state, script) -> transform(
            array(CASE IF(state.doc.deleted, NULL, script.number) {" ".join(cases)} WHEN 0 THEN state.doc END),
            result -> struct(coalesce(result, state.doc) AS doc, IF(
                result IS NOT NULL,
                state.refused,
                array_append(state.refused, (script.seq AS seq, IF(state.doc.deleted, 'missing', 'invalid') AS reason))
            ) AS refused))[0]) AS state"""


def _compile_script(template: str, docs: DataFrame) -> str | None:
    """Compile a script template to SQL, or return None if the template is invalid or Spark rejects it.

    The SQL evaluates to ``state.doc`` after applying ``script``, or to null if a value cannot be cast.
    """
    literals = (f"script.constants[{index}]" for index in itertools.count())
    try:
        steps = [
            _compile_statement(statement.strip(), literals)
            for statement in template.strip().removesuffix(";").split(";")
        ]
        steps.append(_build_set_field_sql("doc_version", "doc.doc_version + 1"))
        cases = " ".join(f"WHEN {n} THEN {step}" for n, step in enumerate(steps, 1))
        step_lambda = f"(doc, turn) -> CASE IF(doc IS NULL, 0, turn) {cases} END"
        script_sql = f"aggregate(sequence(1, {len(steps)}), state.doc, {step_lambda})"
        docs.selectExpr(
            "struct(doc) AS state", "struct(doc.tags AS constants) AS script"
        ).selectExpr(script_sql)
    except (ValueError, AnalysisException):
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "StackOverflowError":
            raise
        return None
    return script_sql


def _compile_statement(statement: str, literals: Iterator[str]) -> str:
    """Compile one statement to SQL that evaluates to the updated ``doc``."""
    if deletion := re.fullmatch(r"(?is)delete(?:\s+where\b(.+))?", statement):
        return _build_set_field_sql(
            "deleted",
            f"doc.deleted OR ({_compile_expression(deletion[1] or 'true', literals)}) IS TRUE",
        )
    if statement == "tags.clear()":
        return _assign("tags", "array()")
    if call := re.fullmatch(r"(?s)tags\.(add|remove)\((.*)\)", statement):
        return _assign(
            "tags",
            _TAG_UPDATE_TEMPLATES[call[1]].format(
                _compile_expression(call[2], literals)
            ),
        )
    assignment = re.fullmatch(r"(?s)([\w.]+)\s*([-+*/]?)=(.*)", statement)
    if not assignment or assignment[1] not in FIELDS:
        raise ValueError(f"{statement} is no statement")
    field = assignment[1]
    operator = assignment[2]
    value = _compile_expression(assignment[3], literals)
    if operator == "+" and FIELDS[field] == "string":
        return _assign(field, f"concat_ws('', doc.{field}, {value})")
    update_sql = _assign(
        field,
        (
            f"coalesce({_compile_expression(field, literals)}, 0) {operator} {value}"
            if operator
            else value
        ),
    )
    return (
        f"IF(CAST({value} AS double) = 0, NULL, {update_sql})"
        if operator == "/"
        else update_sql
    )


def _compile_expression(expression: str, literals: Iterator[str]) -> str:
    """Compile an expression to SQL, binding its fields and literals. Integers are widened to prevent overflow."""

    def compile_token(match: re.Match) -> str:
        token = match[0]
        if token in _LITERAL_TYPES:
            return f"CAST({next(literals)} AS {_LITERAL_TYPES[token]})"
        if token in FIELDS:
            return (
                f"CAST(doc.{token} AS {_LITERAL_TYPES['0']})"
                if FIELDS[token] == "bigint"
                else f"doc.{token}"
            )
        if token.lower() in ALLOWED_WORDS:
            return token
        raise ValueError(f"{token} is not allowed")

    if (
        min(
            itertools.accumulate((char == "(") - (char == ")") for char in expression),
            default=0,
        )
        < 0
    ):
        raise ValueError("a closing bracket has no opening one")
    return (
        "("
        + re.sub(r"''|--|/\*|[\w.]+|[^-+*/%=<>!|(),\s]", compile_token, expression)
        + ")"
    )


def _assign(field: str, value: str) -> str:
    cast_sql = f"try_cast(value AS {FIELDS[field]})"
    update_sql = f"IF(value IS NOT NULL AND {cast_sql} IS NULL, NULL, {_build_set_field_sql(field, cast_sql)})"
    return f"transform(array({value}), value -> {update_sql})[0]"


def _build_set_field_sql(path: str, value: str, parent: str = "doc") -> str:
    """Build SQL that copies a struct, replacing the field at a dotted path."""
    first, _, rest = path.partition(".")
    replacement = (
        _build_set_field_sql(rest, value, f"{parent}.{first}") if rest else value
    )
    field_exprs = (
        f"{replacement if name == first else f'{parent}.{name}'} AS {name}"
        for name in _STRUCT_FIELDS[parent]
    )
    return f"struct({', '.join(field_exprs)})"
