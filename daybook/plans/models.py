"""Definitions of the eight warehouse models, in dependency order."""

from dataclasses import dataclass

from daybook.staging.models import STAGING_MODELS, STG_CREATED

FACT = "fct_accounts_snapshot_day"
DIM_ACCOUNTS = "dim_accounts"
DIM_USERS = "dim_users"
WIDE = "accounts_daily"

STAGING_VIEWS = {model.name: model for model in STAGING_MODELS}


@dataclass(frozen=True)
class Model:
    """A warehouse model with its layer and direct dependencies."""

    name: str
    layer: str
    depends_on: tuple[str, ...] = ()

    @property
    def materialization(self) -> str:
        """Return 'view' for staging models and 'table' for all others."""
        return "view" if self.name in STAGING_VIEWS else "table"


# Models in each stage depend only on models from earlier stages.
BUILD_STAGES = (
    tuple(Model(name, "staging") for name in STAGING_VIEWS),
    (
        Model(FACT, "marts", tuple(STAGING_VIEWS)),
        Model(DIM_ACCOUNTS, "marts", tuple(STAGING_VIEWS)),
    ),
    (Model(DIM_USERS, "marts", (STG_CREATED.name, FACT)),),
    (Model(WIDE, "activation", (FACT, DIM_ACCOUNTS, DIM_USERS)),),
)

MODELS = {model.name: model for stage in BUILD_STAGES for model in stage}


def upstream_of(name: str) -> set[str]:
    """Return the names of a model's direct and transitive dependencies."""
    direct_deps = MODELS[name].depends_on
    return set(direct_deps).union(*map(upstream_of, direct_deps))
