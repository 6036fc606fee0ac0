"""Medallion (bronze, silver, gold) pipelines on Spark for questionnaire data and its run logs."""

from nightledger.functions.bins import Bins
from nightledger.operators.correlation import CorrelationTable
from nightledger.operators.factors import FactorImpact
from nightledger.operators.groups import GroupProfile
from nightledger.operators.validation import InRange, NotNull, OneOf, Rule
from nightledger.plans.dataset import Dataset
from nightledger.plans.job import LayeredJob
from nightledger.plans.workspace import Workspace
from nightledger.session import get_session
from nightledger.sources.deliveries import CsvFolder, ParquetExport

__version__ = "0.1.0"

__all__ = [
    "Bins",
    "CorrelationTable",
    "CsvFolder",
    "Dataset",
    "FactorImpact",
    "GroupProfile",
    "InRange",
    "LayeredJob",
    "NotNull",
    "OneOf",
    "ParquetExport",
    "Rule",
    "Workspace",
    "get_session",
]
