-- uses: star_build, enlarged.star_build
SELECT model, b.layer AS schema_name, if(b."materialized" = 'view', 'view', 'table') AS object_type,
    b.row_count AS rows_before, if(object_type = 'view', a.row_count, b.row_count) AS rows_after
FROM star_build b JOIN enlarged_star_build a USING (model)
