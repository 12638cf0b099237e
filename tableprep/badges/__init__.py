"""Table spec and analytics for badge award dumps from Q&A sites.

Each record is one badge awarded to one user. The analytics take the cleaned table, so they accept
either the output of :func:`~tableprep.operators.cleaning.clean` or the published store.
"""

from tableprep.badges.spec import BADGES

__all__ = ["BADGES"]
