"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` folder. They specify the expected results without optimizing
for scale, and the tests validate the Spark jobs against them. A ``-- uses: a, b`` line declares dependencies.
"""

import re
from pathlib import Path

LIBRARY = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class DefinitionRegistry:
    """Registry of the SQL definitions in the packages under ``roots``, keyed by file stem."""

    def __init__(self, *roots: Path):
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Compile a definition into a single statement over the source tables, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in self._with_used(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_used(self, name: str) -> dict[str, str]:
        sql = self._files[name].read_text()
        dependencies = {}
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                dependencies |= self._with_used(dependency)
        return dependencies | {name: sql}
