"""Profile, validate, clean and publish large data dumps with Spark."""

from tableprep.spec import Field, Rule, TableSpec

__all__ = ["Field", "Rule", "TableSpec"]
