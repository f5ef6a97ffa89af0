"""areapanel: an area-by-year panel study of neighbourhood change, on Spark.

The library turns raw yearly open-data extracts about the areas of a city
(income, rent, sale prices, police incidents, population rates, household
occupancy, place registries, a business census, vehicle ages) into an
area x year panel of indicators, and derives from it change rankings,
category-mix profiles against a city benchmark, a k-means typology with its
diagnostics, and GeoJSON for maps.

Everything is a lazy ``DataFrame -> DataFrame`` step planned by Catalyst;
``areapanel.jobs`` binds the steps to a folder of source tables.
"""

__version__ = "0.1.0"
