-- First text/csv resource of each package.
SELECT package_id, package_name,
    list_filter(resources, lambda r: r.mimetype = 'text/csv')[1].url AS csv_url,
    coalesce(len(list_filter(resources, lambda r: r.mimetype = 'text/csv')), 0)::INTEGER AS n_csv
FROM catalogue_packages
