SELECT * FROM (VALUES ('Yellow taxi', CAST(NULL AS VARCHAR)), ('Green taxi', NULL), ('Uber taxi', NULL), ('Lyft taxi', NULL)) t(name, description)
