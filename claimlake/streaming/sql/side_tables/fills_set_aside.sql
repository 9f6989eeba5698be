SELECT pde_id, if(service_date IS NULL, 'undated', 'late') AS reason
FROM fills
WHERE service_date IS NULL OR bronze_load_date - service_date > 90
