"""A quality classifier that learns passage importance from document-level labels."""

from pairwell.llm.quality.attention import AttentionModel, Training
from pairwell.llm.quality.classifier import fit_quality_model, with_quality

__all__ = ["AttentionModel", "Training", "fit_quality_model", "with_quality"]
