SELECT DISTINCT src, dst FROM link_graph WHERE src <> dst
