"""DataFrame transformations. The jobs in ``vitrine.plans`` connect them to source tables and sinks."""
