"""Registry of the ten standard reports, with the metadata needed to run and publish them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wardlight.arguments import DateLike
from wardlight.reports import ages, diseases, services, volumes


@dataclass(frozen=True)
class Report:
    """A report function over encounters and a date range, with the key columns that identify and sort its rows."""

    function: Callable[..., DataFrame]
    keys: tuple[str, ...] = ()
    uses_ages: bool = False

    def run(
        self,
        encounters: DataFrame,
        start: DateLike,
        end: DateLike,
        as_of: DateLike | None = None,
    ) -> DataFrame:
        """Run the report for a date range. `as_of` is ignored unless the report uses ages."""
        return self.function(
            encounters, start, end, **({"as_of": as_of} if self.uses_ages else {})
        )


REPORTS = {
    "total_patients": Report(volumes.total_patients),
    "patients_by_doctor": Report(volumes.patients_by_doctor, ("doctor_name",)),
    "patients_by_faculty": Report(volumes.patients_by_faculty, ("faculty",)),
    "disease_rate_by_faculty": Report(
        diseases.disease_rate_by_faculty, ("faculty", "diagnosis")
    ),
    "most_common_disease": Report(diseases.most_common_disease, ("faculty",)),
    "age_group_counts": Report(ages.age_group_counts, uses_ages=True),
    "average_age_by_diagnosis": Report(
        ages.average_age_by_diagnosis, ("diagnosis",), uses_ages=True
    ),
    "service_counts": Report(services.service_counts, ("service",)),
    "services_by_room": Report(services.services_by_room, ("room",)),
    "service_by_gender": Report(
        partial(services.service_by_gender, genders=services.GENDERS), ("service",)
    ),
}
