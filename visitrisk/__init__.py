"""Cohort extraction and risk modelling for repeated self-harm, on Spark."""

from visitrisk.study import Study

__all__ = ["Study"]
