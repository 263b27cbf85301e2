"""strata: a Spark-native sales warehouse built from CRM and ERP extracts.

Six source extracts (CRM customers, product versions and sales lines; ERP
demographics, locations and product categories) are landed in a bronze layer,
cleansed in silver, modelled as a gold star schema and reported on.  Three
modelling profiles are provided:

* ``proc`` - deep cleansing: latest row per customer, rebuilt product
  version dates, repaired sales amounts; gold keeps current products only.
* ``star`` - typed and trimmed sources, conformed join keys, materialised
  gold tables with a date dimension and OLAP reports.
* ``kpi``  - light cleansing, unconformed keys, gold views and a KPI sheet.

Every job is a DataFrame function, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
