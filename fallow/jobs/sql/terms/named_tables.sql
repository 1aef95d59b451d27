SELECT unnest(['acq_picklist', 'container_biblio_record_entry_bucket', 'container_call_number_bucket',
               'container_copy_bucket', 'container_user_bucket', 'reporter_output_folder',
               'reporter_report_folder', 'reporter_template_folder', 'vandelay_queue'])
