"""The emission domain: dimension, fact table, figures, quality and revisions."""

from emiscope.plans import analyses, dimension, fact, maps, quality, revisions

__all__ = ["analyses", "dimension", "fact", "maps", "quality", "revisions"]
