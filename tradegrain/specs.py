"""Reference SQL specifications of the jobs, in DuckDB's dialect.

Each package keeps its specs in its `sql` folder. They are written for clarity rather than scale and share no
code with the Spark plans, so they serve as an independent test oracle. A first line `-- uses: a, b` includes
those specs as CTEs of the same name. A placeholder `{a}` inlines a spec, whose table references then
resolve in the surrounding scope.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"\A-- uses: (.*)\n")
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_spec_names() -> set[str]:
    """Return the names of all specs, both queries and their shared intermediate steps."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def render_spec_sql(name: str, *extra_roots: Path) -> str:
    """Render a spec as a self-contained query over the input tables. `extra_roots` are searched after this package."""
    ctes: dict[str, str] = {}

    def read_spec(spec_name: str) -> str:
        for root in (_PACKAGE, *extra_roots):
            for path in root.glob(f"*/sql/{spec_name}.sql"):
                return path.read_text(encoding="utf-8")
        raise KeyError(f"no SQL statement is named {spec_name}")

    def render_body(spec_name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: render_body(match[1]),
            _USES_DIRECTIVE_PATTERN.sub("", read_spec(spec_name)),
        )

    def add_cte(spec_name: str) -> None:
        if spec_name not in ctes:
            uses_match = _USES_DIRECTIVE_PATTERN.match(read_spec(spec_name))
            for dependency in uses_match[1].split(", ") if uses_match else []:
                add_cte(dependency)
            ctes[spec_name] = f"{spec_name} AS (\n{render_body(spec_name)})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
