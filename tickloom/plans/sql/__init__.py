"""Reference implementations of the queries in DuckDB SQL, not optimized for scale.

The tests compare the Spark results against these statements. A file may select from the landing
tables and from any other file by name. `$name` inlines a fragment that reads a table defined just
before it, so the same formula can be reused for several inputs.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files
from string import Template

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def is_defined(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained statement over the landing tables, with dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _find_dependencies(current)
        pending.extend(set(graph[current]) - set(graph))
    ctes = (
        f"{cte} AS (\n{_render_template(cte)})"
        for cte in TopologicalSorter(graph).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _render_template(name: str) -> str:
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            fragment: _render_template(fragment)
            for fragment in template.get_identifiers()
        }
    )


def _find_dependencies(name: str) -> list[str]:
    return sorted(
        set(re.findall(r"(?:FROM|JOIN) (\w+)", _render_template(name)))
        & set(_SQL_FILES)
    )
