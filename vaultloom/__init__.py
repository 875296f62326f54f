"""Incremental Data Vault loading on Apache Spark."""

from vaultloom.model import CLIENT, Attribute, Entity, Run, Table
from vaultloom.plans.csv_run import CsvLoader
from vaultloom.plans.relationships import RelationshipLoader
from vaultloom.plans.vault_run import Safeguards, VaultLoader
from vaultloom.session import start_session
from vaultloom.sources.warehouse import Warehouse

__all__ = [
    "CLIENT",
    "Attribute",
    "CsvLoader",
    "Entity",
    "RelationshipLoader",
    "Run",
    "Safeguards",
    "Table",
    "VaultLoader",
    "Warehouse",
    "start_session",
]
